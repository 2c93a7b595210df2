"""Inputs made up for the tests that must not vanish or pass without notice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casematch.functions.lookup import parsed_lookup
from casematch.operators.temporal import earlier_request_counts
from casematch.sources import pages as page_src

GOOD = '{"features":[{"properties":{"opa_account_num":"000000001"}}]}'


@pytest.mark.parametrize("tail,outcome", [("", "ok"), (" \n", "ok"), (" garbage", "error"), ("]", "error"), ("}", "error"),
                                          (GOOD, "error"), ("," + GOOD, "error")])
def test_text_after_the_answer_is_an_error(spark, tail, outcome):
    df = spark.createDataFrame([(200, GOOD + tail)], "s int, b string").select(parsed_lookup("s", "b").alias("r"))
    assert df.first().r.lookup_status == outcome


def test_violations_without_parcel_are_counted_as_not_preceded(spark):
    day = dt.datetime(2025, 3, 1)
    req = spark.createDataFrame([("r", "000000001", day)],
                                "service_request_id string, opa_account_num string, requested_datetime timestamp")
    vio = spark.createDataFrame([(1, "000000001", day + dt.timedelta(1)), (2, None, day + dt.timedelta(1))],
                                "cartodb_id long, opa_account_num string, casecreateddate timestamp")
    got = {r.cartodb_id: r.earlier_requests for r in earlier_request_counts(req, vio).collect()}
    assert got == {1: 1, 2: 0}


@pytest.mark.parametrize("last_status,loadable", [([200, 200], True), ([200, 500], False), ([500, 500], False)])
def test_fetch_without_its_empty_last_page_is_not_loadable(spark, last_status, loadable):
    bodies = ['{"rows":[{"cartodb_id":1}]}', '{"rows":[]}']
    rows = [(i, 1, "violations", i * 10, 10, 1, s, b) for i, (s, b) in enumerate(zip(last_status, bodies))]
    df = spark.createDataFrame(rows, "page_id long, fetch_id long, source string, page_offset long, page_limit int, "
                                     "attempt int, http_status int, body string").withColumn("fetched_at", F.current_timestamp())
    bounds = page_src.fetch_bounds(page_src.unpack_pages(df, "violations"), df, "violations").first()
    assert bounds.loadable == loadable
