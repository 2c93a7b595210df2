"""The paged remote source and live address calls, through injected fetchers."""

import os

import pytest
from pyspark.sql import functions as F

from casematch import schemas
from casematch.sources import address_service, remote

VIO_WIRE = "cartodb_id long, opa_account_num string, casecreateddate string"


@pytest.fixture(scope="module")
def shipped(spark):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "fake_services.py"))
    remote.register(spark)


def _read(spark, **opts):
    return remote.read_remote(spark, "https://sql.example/api", "violations",
                              spark.createDataFrame([], VIO_WIRE).schema, "cartodb_id",
                              fetcher="fake_services:sql_service", **opts)


@pytest.mark.parametrize("page_size", [1, 5, 10, 23, 100])
def test_pages_equal_the_whole_table(spark, shipped, page_size):
    rows = _read(spark, page_size=page_size).collect()
    assert sorted(r.cartodb_id for r in rows) == list(range(1, 24))


def test_rows_added_after_the_count_and_short_answers(spark, shipped):
    for opts in ({"counted": 12}, {"counted": 0}, {"most": 2}, {"counted": 12, "most": 3}):
        assert sorted(r.cartodb_id for r in _read(spark, page_size=5, **opts).collect()) == list(range(1, 24))


def test_failed_page_fails_the_read(spark, shipped):
    with pytest.raises(Exception):
        _read(spark, page_size=5, fail_offset=10).collect()


def test_filters_reach_the_remote_sql(spark):
    schema = spark.createDataFrame([], VIO_WIRE).schema
    reader = remote.SqlHttpReader(schema, {"url": "u", "table": "violations", "key": "cartodb_id"})
    from pyspark.sql.datasource import EqualTo, GreaterThanOrEqual, StringStartsWith
    left = list(reader.pushFilters([EqualTo(("opa_account_num",), "A&B's"),
                                    GreaterThanOrEqual(("cartodb_id",), 5),
                                    StringStartsWith(("opa_account_num",), "0")]))
    assert len(left) == 1
    sql = reader.page_sql(20, 10)
    assert sql == ("SELECT cartodb_id, opa_account_num, casecreateddate FROM violations "
                   "WHERE (opa_account_num = 'A' || chr(38) || 'B''s') AND (cartodb_id >= 5) "
                   "ORDER BY cartodb_id LIMIT 10 OFFSET 20")


def test_live_calls_record_every_outcome(spark, shipped, tmp_dir):
    import datetime as dt
    req = spark.createDataFrame([("r1", "Open", "1 MAIN ST", dt.datetime(2025, 1, 1)),
                                 ("r2", "Open", "2 BAD ST", dt.datetime(2025, 1, 1)),
                                 ("r3", "Open", "3 ELM ST", dt.datetime(2025, 1, 1)),
                                 ("r4", "Open", "4 OAK ST", dt.datetime(2025, 1, 1))], schemas.REQUESTS)
    cache = spark.createDataFrame([("4 OAK ST", "", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
                                  schemas.ADDRESS_CACHE)
    out = address_service.resolve_live(spark, req, cache, "https://geo.example/", f"{tmp_dir}/live",
                                       dt.datetime(2026, 1, 1), batch_size=2, tasks=2, threads_per_task=2,
                                       fetcher="fake_services:address_service")
    got = {r.address: r.opa_account_num for r in out.collect()}
    assert got == {"1 MAIN ST": "000000001", "2 BAD ST": "", "3 ELM ST": "", "4 OAK ST": ""}
    calls = spark.read.parquet(f"{tmp_dir}/live/calls")
    assert calls.count() == 3 and calls.where(F.col("http_status").isNull()).count() == 1
