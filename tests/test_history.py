"""Versions of requests over time, and the share followed within each number of days."""

import datetime as dt

from casematch import schemas
from casematch.operators import loads, temporal

UTC = dt.timezone.utc


def test_request_history_spans(spark):
    def row(key, status, day, address="1 A ST"):
        return (key, status, address, "2025-02-01T00:00:00Z", "License & Inspections", None, None, dt.datetime(2025, 3, day, tzinfo=UTC))

    rows = [row("1", "Open", 1), row("1", "Open", 1), row("1", "Open", 8), row("1", "Closed", 15), row("1", "Open", 22),
            row("2", None, 1, None), row("2", None, 8, None)]
    got = loads.request_history(spark.createDataFrame(rows, schemas.RAW_REQUESTS)).selectExpr(
        "service_request_id", "status", "day(valid_from)", "day(valid_to)").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("1", "Closed", 15, 22), ("1", "Open", 1, 15), ("1", "Open", 22, None), ("2", None, 1, None)]


def test_followup_curve_counts_only_days_watched(spark):
    day = lambda n: dt.datetime(2025, 12, 1, 12, tzinfo=UTC) + dt.timedelta(days=n)
    requests = spark.createDataFrame(
        [("a", "p", day(0)), ("b", "q", day(0)), ("c", "r", day(28)), ("d", "s", day(0)), ("e", "", day(0))],
        "service_request_id string, opa_account_num string, requested_datetime timestamp")
    violations = spark.createDataFrame([(1, "p", day(1)), (2, "q", day(10)), (3, "s", day(0))], schemas.VIOLATIONS)
    got = temporal.followup_curve(requests, violations, dt.datetime(2026, 1, 1)).orderBy("day").collect()
    # The request of 29 December is watched for two days only.
    assert [(r.day, r.at_risk, r.followed, round(r.share_followed, 9)) for r in got] == [(1, 4, 1, 0.25), (10, 2, 1, 0.625)]
