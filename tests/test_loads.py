"""Keyed loads: first wins, last wins, batches, re-runs, keys and pages."""

import datetime as dt

from pyspark.sql import functions as F

from casematch import schemas
from casematch.operators import loads
from casematch.sources.sinks import insert_if_absent, upsert_to_new_version


def ts(d, h=0):
    return dt.datetime(2025, 1, d, h)


# Made-up raw request rows: key k1 changes status between runs, k2 falls outside
# the window, k3 has an unreadable time, k4 has a near-miss agency spelling.
RAW = [
    ("k1", "Open", "1 MAIN ST", "2025-03-01T10:00:00Z", "License & Inspections", "s", None, ts(5)),
    ("k1", "Closed", "1 MAIN ST", "2025-03-01T10:00:00Z", "License & Inspections", "s", None, ts(12)),
    ("k1", "Closed", "1 MAIN ST", "2025-03-01T10:00:00Z", "License & Inspections", "s", None, ts(12)),
    ("k2", "Open", "2 MAIN ST", "2024-12-31T23:59:59Z", "License & Inspections", "s", None, ts(5)),
    ("k3", "Open", "3 MAIN ST", "unknown", "License & Inspections", "s", None, ts(5)),
    ("k4", "Open", "4 MAIN ST", "2025-03-01T10:00:00Z", "License & Inspections ", "s", None, ts(5)),
    ("k5", None, None, "2025-12-31T23:59:59Z", "License & Inspections", None, None, ts(19)),
    ("k6", "open", " 6 main st", "2026-01-01T00:00:00Z", "License & Inspections", "s", None, ts(19)),
]


def _raw(spark, rows=RAW):
    return spark.createDataFrame(rows, schemas.RAW_REQUESTS)


def test_first_wins_and_filters(spark):
    got = {r.service_request_id: (r.status, r.address) for r in loads.load_requests(_raw(spark)).collect()}
    assert got == {"k1": ("Open", "1 MAIN ST"), "k5": (None, None)}


def test_last_wins(spark):
    got = {r.service_request_id: r.status for r in loads.load_requests(_raw(spark), first_wins=False).collect()}
    assert got == {"k1": "Closed", "k5": None}


def test_batches_and_reruns_equal_one_load(spark, tmp_dir):
    raw = _raw(spark)
    target = f"{tmp_dir}/requests"
    for cutoff in (ts(6), ts(13), ts(20), ts(20)):
        batch = loads.load_requests(raw.where(F.col("fetched_at") < cutoff))
        out = insert_if_absent(spark, batch, target, "service_request_id", schemas.REQUESTS)
    whole = loads.load_requests(raw)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, whole.collect()))


def test_upsert_replaces_whole_rows_in_a_new_version(spark, tmp_dir):
    cur = spark.createDataFrame([("a", "1"), ("b", "2")], "address string, opa_account_num string")
    new = spark.createDataFrame([("b", "9"), ("c", "3")], "address string, opa_account_num string")
    out = upsert_to_new_version(spark, cur, new, "address", f"{tmp_dir}/v2")
    assert sorted(map(tuple, out.collect())) == [("a", "1"), ("b", "9"), ("c", "3")]


def test_keys(spark):
    table = spark.createDataFrame([(f"{i:03d}", "Open", "x", ts(1)) for i in range(25)], schemas.REQUESTS)
    keys = spark.createDataFrame([("003",), ("003",), ("999",)], "k string")
    assert [r.service_request_id for r in loads.get_by_keys(table, "service_request_id", keys).collect()] == ["003"]
    kept = loads.delete_by_keys(table, "service_request_id", keys)
    assert kept.count() == 24
    assert loads.delete_by_keys(kept, "service_request_id", keys).count() == 24
