"""Raw response pages: retries, the empty final page and missing pages."""

import datetime as dt
import json

import pytest

from casematch import schemas
from casematch.sources import pages


def _page(pid, fetch, off, attempt, status, rows):
    body = json.dumps({"rows": rows, "time": 0.1, "fields": {}, "total_rows": len(rows)}) if status == 200 \
        else "<html>error</html>"
    return (pid, fetch, "public_cases_fc", off, 2, attempt, dt.datetime(2026, 1, 13), status, body)


def _row(k):
    return {"service_request_id": k, "status": "Open", "address": None, "requested_datetime": "2025-05-01T00:00:00Z"}


def _run(spark, rows):
    df = spark.createDataFrame(rows, schemas.FEED_PAGES)
    unpacked = pages.unpack_pages(df, "public_cases_fc")
    bounds = pages.fetch_bounds(unpacked, df, "public_cases_fc")
    return unpacked, bounds, pages.used_rows(unpacked, bounds)


def test_retries_and_end_page(spark):
    rows = [_page(1, 1, 0, 1, 500, []), _page(2, 1, 0, 2, 200, [_row("a"), _row("b")]),
            _page(3, 1, 2, 1, 200, [_row("b")]), _page(4, 1, 4, 1, 200, []),
            _page(5, 1, 6, 1, 200, [_row("zz")])]
    _, bounds, used = _run(spark, rows)
    b = bounds.first()
    assert b.end_offset == 4 and b.complete and b.loadable
    assert sorted(r.service_request_id for r in used.collect()) == ["a", "b", "b"]
    audit = pages.feed_page_audit(spark.createDataFrame(rows, schemas.FEED_PAGES)).first()
    assert (audit.pages, audit.failed_attempts, audit.row_total, audit.distinct_keys, audit.complete) == (4, 1, 3, 2, True)


def test_missing_page_is_not_loadable(spark):
    rows = [_page(1, 1, 0, 1, 200, [_row("a")]), _page(2, 1, 2, 1, 500, []), _page(3, 1, 4, 1, 200, [])]
    _, bounds, _ = _run(spark, rows)
    b = bounds.first()
    assert not b.loadable and not b.complete


def test_load_fails_on_missing_page(spark, tmp_dir):
    from casematch.plans import queries
    src = spark.createDataFrame([_page(1, 1, 0, 1, 200, [_row("a")]), _page(2, 1, 2, 1, 500, []),
                                 _page(3, 1, 4, 1, 200, [])], schemas.FEED_PAGES)
    folder = f"{tmp_dir}/in"
    src.write.parquet(f"{folder}/feed_pages.parquet")
    spark.createDataFrame([], schemas.RAW_REQUESTS).write.parquet(f"{folder}/service_requests.parquet")
    with pytest.raises(pages.IncompleteFetch):
        queries.load_request_pages(spark, folder)


def _folder(spark, tmp_dir, page_rows):
    folder = f"{tmp_dir}/in"
    spark.createDataFrame(page_rows, schemas.FEED_PAGES).write.parquet(f"{folder}/feed_pages.parquet")
    spark.createDataFrame([], schemas.RAW_REQUESTS).write.parquet(f"{folder}/service_requests.parquet")
    return folder


def test_the_earlier_fetch_wins_whatever_its_number(spark, tmp_dir):
    from casematch.plans import queries
    later = [_page(1, 1, 0, 1, 200, [_row("a") | {"status": "Closed"}, _row("b")]), _page(2, 1, 2, 1, 200, [])]
    earlier = [(*p[:6], p[6] - dt.timedelta(days=7), *p[7:])
               for p in (_page(3, 2, 0, 1, 200, [_row("a"), _row("c")]), _page(4, 2, 2, 1, 200, []))]
    got = queries.load_request_pages(spark, _folder(spark, tmp_dir, later + earlier)).collect()
    assert {r.service_request_id: r.status for r in got} == {"a": "Open", "b": "Open", "c": "Open"}


def test_a_row_without_a_key_fails_before_anything_is_written(spark, tmp_dir, monkeypatch):
    from casematch.plans import queries
    folder = _folder(spark, tmp_dir, [_page(1, 1, 0, 1, 200, [_row("a"), _row(None)]), _page(2, 1, 2, 1, 200, [])])
    monkeypatch.setattr(queries, "new_run_dir", lambda *a: pytest.fail("a folder was begun"))
    with pytest.raises(pages.IncompleteFetch):
        queries.load_request_pages(spark, folder)
