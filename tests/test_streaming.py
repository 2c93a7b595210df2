"""Streaming jobs: any batch split, restarts, late rows and incremental counts."""

import datetime as dt
import os

from casematch import schemas
from casematch.operators import loads, temporal
from casematch.operators.enrich import attach_parcel
from casematch.streaming import cache_updates, counts, ingest, watermark


def _land(spark, rows, schema, folder, batches):
    """Write rows as one file per batch (a list of fetched_at cut points) with ordered file times."""
    df = spark.createDataFrame(rows, schema)
    bounds = [dt.datetime(1900, 1, 1)] + batches + [dt.datetime(2100, 1, 1)]
    for i in range(len(bounds) - 1):
        part = df.where((df.fetched_at >= bounds[i]) & (df.fetched_at < bounds[i + 1]))
        path = f"{folder}/run={i:03d}"
        part.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_600_000_000 + i * 60,) * 2)
    return folder


def f(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


# Made-up raw requests: r1 changes status later, r2 arrives late, r3 has no valid time.
RAW_REQ = [
    ("r1", "Open", "A", "2025-01-01T10:00:00Z", "License & Inspections", "s", None, f(2)),
    ("r1", "Closed", "A", "2025-01-01T10:00:00Z", "License & Inspections", "s", None, f(9)),
    ("r2", "Open", "B", "2025-01-01T12:00:00Z", "License & Inspections", "s", None, f(16)),
    ("r3", "Open", "A", "unknown", "License & Inspections", "s", None, f(9)),
    ("r4", "open", "A", "2025-01-08T00:00:00Z", "License & Inspections", "s", None, f(9)),
]
# Made-up raw violations: v1 is corrected later, v3 arrives after the requests it follows.
RAW_VIO = [
    (1, "001", "2025-01-05T00:00:00Z", "CV-101", f(6)),
    (1, "009", "2025-01-05T00:00:00Z", "CV-101", f(20)),
    (2, "001", "2025-01-08T00:00:00Z", "CV-102", f(9)),
    (3, "002", "2025-01-09T00:00:00Z", "CV-103", f(23)),
]


def test_ingest_stream_any_split_and_restart(spark, tmp_dir):
    want = sorted(map(tuple, loads.load_requests(spark.createDataFrame(RAW_REQ, schemas.RAW_REQUESTS)).collect()))
    for cuts in ([], [f(5)], [f(3), f(10), f(17)]):
        folder = _land(spark, RAW_REQ, schemas.RAW_REQUESTS, f"{tmp_dir}/land{len(cuts)}", cuts)
        table, ck = f"{tmp_dir}/t{len(cuts)}", f"{tmp_dir}/ck{len(cuts)}"
        ingest.start_ingest(spark, "requests", folder, table, ck, max_files_per_trigger=1).awaitTermination()
        # A restart over the same checkpoint adds nothing.
        ingest.start_ingest(spark, "requests", folder, table, ck, max_files_per_trigger=1).awaitTermination()
        assert sorted(map(tuple, ingest.stored_table(spark, "requests", table).collect())) == want


def test_counts_stream_equals_batch_counts(spark, tmp_dir):
    cache = spark.createDataFrame([("A", "001"), ("B", "002")], "address string, opa_account_num string")
    req_land = _land(spark, RAW_REQ, schemas.RAW_REQUESTS, f"{tmp_dir}/lr", [f(5), f(10)])
    vio_land = _land(spark, RAW_VIO, schemas.RAW_VIOLATIONS, f"{tmp_dir}/lv", [f(7), f(21)])
    counts.start_counts(spark, req_land, vio_land, cache, f"{tmp_dir}/out", f"{tmp_dir}/ck",
                        max_files_per_trigger=1).awaitTermination()
    got = {r.service_request_id: r.violation_count for r in counts.current_counts(spark, f"{tmp_dir}/out").collect()}
    req = loads.load_requests(spark.createDataFrame(RAW_REQ, schemas.RAW_REQUESTS))
    vio = loads.load_violations(spark.createDataFrame(RAW_VIO, schemas.RAW_VIOLATIONS))
    want = {r.service_request_id: r.violation_count
            for r in temporal.count_later_violations(attach_parcel(req, cache), vio).collect()}
    assert got == want == {"r1": 2, "r2": 1, "r4": 0}


def test_cache_updates_last_call_wins(spark, tmp_dir):
    ok = '{"features":[{"properties":{"opa_account_num":"%s"}}]}'
    calls = [(1, "A", f(2), 200, ok % "111"), (2, "A", f(9), 503, "<html/>"),
             (3, "B", f(9), 200, ok % "222"), (4, "B", f(9), 200, ok % "333")]
    land = _land(spark, calls, schemas.ADDRESS_LOOKUPS, f"{tmp_dir}/land", [f(5)])
    base = spark.createDataFrame([("A", "000", f(1), f(1)), ("C", "", f(1), f(1))], schemas.ADDRESS_CACHE)
    cache_updates.start_cache_updates(spark, land, f"{tmp_dir}/log", f"{tmp_dir}/ck",
                                      max_files_per_trigger=1).awaitTermination()
    got = {r.address: (r.opa_account_num, r.updated_at)
           for r in cache_updates.current_cache(spark, base, f"{tmp_dir}/log").collect()}
    assert got == {"A": ("", f(9)), "B": ("333", f(9)), "C": ("", f(1))}


def test_watermark_drops_rows_strictly_before_it(spark, tmp_dir):
    def row(k, t, fetched):
        return (k, "Open", "A", t, "X", "s", None, fetched)
    rows = [row("a", "2025-01-10T00:00:00Z", f(10)),          # batch 1: watermark becomes Jan 3
            row("b", "2025-01-03T00:00:00Z", f(11)),          # exactly at the watermark: kept
            row("c", "2025-01-02T23:59:59Z", f(11)),          # before it: dropped
            row("a", "2025-01-10T00:00:00Z", f(11)),          # repeat key: counted once
            row("d", "bad", f(11))]
    land = _land(spark, rows, schemas.RAW_REQUESTS, f"{tmp_dir}/land", [f(11)])
    watermark.start_daily_requests(spark, land, f"{tmp_dir}/days", f"{tmp_dir}/ck").awaitTermination()
    got = {r.request_day: r.requests for r in watermark.current_daily_requests(spark, f"{tmp_dir}/days").collect()}
    assert got == {dt.date(2025, 1, 10): 1, dt.date(2025, 1, 3): 1}, got
