"""Column expressions: event times, lookup bodies, URLs, shares and text."""

import datetime as dt

from pyspark.sql import functions as F

from casematch.functions import (candidate_parcels, fold_address, format_count, format_share,
                                 lookup_url, parse_event_time, parsed_lookup, safe_percent, utc_date)


def test_event_time_accepts_only_real_utc_times(spark):
    cases = {
        "2025-01-01T00:00:00Z": dt.datetime(2025, 1, 1),
        "2024-02-29T12:34:56Z": dt.datetime(2024, 2, 29, 12, 34, 56),
        "2025-02-29T00:00:00Z": None, "2025-04-31T00:00:00Z": None, "2025-13-01T00:00:00Z": None,
        "2025-01-01T24:00:00Z": None, "2025-01-01T23:59:60Z": None, "2025-01-01T00:00:00z": None,
        " 2025-01-01T00:00:00Z": None, "2025-01-01T00:00:00Z ": None, "2025-1-01T00:00:00Z": None,
        "2025-01-01 00:00:00": None, "unknown": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    assert got == cases


def test_event_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = spark.createDataFrame([("2025-03-01T02:30:00Z",)], "t string").select(
            F.unix_seconds(parse_event_time("t")).alias("s"), utc_date(parse_event_time("t")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.s == int(dt.datetime(2025, 3, 1, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    assert r.d == dt.date(2025, 3, 1)


# Bodies below are made up for the test: they mimic the address service's answers.
LOOKUP_CASES = [
    (200, '{"features":[{"properties":{"opa_account_num":"012"}},{"properties":{"opa_account_num":"9"}}]}', "012", "ok"),
    (200, '{"features":[{"properties":{"opa_account_num":null}}]}', None, "not_found"),
    (200, '{"features":[{"properties":{}}]}', "", "not_found"),
    (200, '{"features":[{}]}', "", "not_found"),
    (200, '{"features":[]}', "", "not_found"),
    (200, '{}', "", "not_found"),
    (200, '{"features":null}', "", "error"),
    (200, '{"features":{"a":1}}', "", "error"),
    (200, '{"features":[{"properties":null}]}', "", "error"),
    (200, '{"features":[{"properties":{"opa_account_num":"0', "", "error"),
    (200, '[1,2]', "", "error"),
    (200, None, "", "error"),
    (404, '{"status":404,"error":"Not Found"}', "", "not_found"),
    (500, '<html>gateway error</html>', "", "error"),
    (503, '{"features":[{"properties":{"opa_account_num":"1"}}]}', "", "error"),
    (None, None, "", "error"),
]


def test_lookup_outcomes(spark):
    df = spark.createDataFrame([(i, s, b) for i, (s, b, _, _) in enumerate(LOOKUP_CASES)],
                               "i int, http_status int, body string")
    rows = df.select("i", parsed_lookup("http_status", "body").alias("p")).orderBy("i").collect()
    got = [(r.p.opa_account_num, r.p.lookup_status) for r in rows]
    assert got == [(p, s) for _, _, p, s in LOOKUP_CASES]


def test_candidates_skip_missing_and_null(spark):
    body = ('{"features":[{"properties":{"opa_account_num":"A"}},{"properties":{}},'
            '{"properties":{"opa_account_num":null}},{"properties":{"opa_account_num":"B"}}]}')
    df = spark.createDataFrame([(200, body), (500, body), (200, "{}")], "http_status int, body string")
    got = [r.c for r in df.select(candidate_parcels("http_status", "body").alias("c")).collect()]
    assert got == [["A", "B"], None, None]


def test_candidates_need_a_body_that_ends_with_its_object(spark):
    body = '{"features":[{"properties":{"opa_account_num":"1"}},{"properties":{"opa_account_num":"2"}}]}'
    df = spark.createDataFrame([(200, body), (200, body + " garbage"), (200, body + ",{}"), (404, body)], "s int, b string")
    assert [r.c for r in df.select(candidate_parcels("s", "b").alias("c")).collect()] == [["1", "2"], None, None, None]


def test_lookup_url_encoding(spark):
    cases = {
        "100 MAIN ST": "P/100%20MAIN%20ST",
        "A&B+C": "P/A%26B%2BC",
        "7 OAK AVE": "P/7%C2%A0OAK%20AVE",
        "a_b.c-d~e/f*g": "P/a_b.c-d~e/f%2Ag",
        "": "P/",
        "50%": "P/50%25",
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: r.u for r in df.select("a", lookup_url("P/", "a").alias("u")).collect()}
    assert got == cases


def test_shares_and_text(spark):
    df = spark.createDataFrame([(19631, 45656), (18374, 45656), (0, 0), (1, 16)], "n long, d long")
    rows = df.select(format_count("n").alias("c"), format_share(safe_percent("n", "d")).alias("p")).collect()
    assert [(r.c, r.p) for r in rows] == [("19,631", "43.0"), ("18,374", "40.2"), ("0", "0.0"), ("1", "6.2")]


def test_fold_address(spark):
    df = spark.createDataFrame([("  12 main  st ",), ("12 MAIN ST UNIT 2",)], "a string")
    assert [r.f for r in df.select(fold_address("a").alias("f")).collect()] == ["12 MAIN ST", "12 MAIN ST UNIT 2"]
