"""Counting and pairing later violations: edge cases and brute-force checks."""

import datetime as dt
import random

import pytest

from casematch import schemas
from casematch.operators import enrich, summary, temporal
from fixtures import edge_tables


def _counts(df):
    return {r.service_request_id: r.violation_count for r in df.collect()}


def test_edge_fixture_counts(spark):
    req, cache, vio = edge_tables(spark)
    counts = temporal.count_later_violations(enrich.attach_parcel(req, cache), vio)
    assert _counts(counts) == {"r01": 2, "r02": 2, "r03": 1, "r04": 1, "r05": 0, "r10": 0}


def test_edge_fixture_summary_and_pending(spark):
    req, cache, vio = edge_tables(spark)
    counts = temporal.count_later_violations(enrich.attach_parcel(req, cache), vio)
    s = summary.outcome_summary(req, counts).first()
    assert (s.total_requests, s.matched_requests, s.open_requests) == (11, 4, 5)
    assert f"{s.pct_matched:.1f}" == "36.4" and f"{s.pct_open:.1f}" == "45.5"
    pending = {r.address for r in enrich.pending_addresses(req, cache).collect()}
    assert pending == {"a", ""}


def test_edge_fixture_one_to_one(spark):
    req, cache, vio = edge_tables(spark)
    pairs = temporal.match_one_to_one(enrich.attach_parcel(req, cache), vio)
    assert {(r.service_request_id, r.cartodb_id) for r in pairs.collect()} == {("r01", 1), ("r02", 2)}


def test_worked_examples(spark):
    # An earlier violation does not count; one violation counts for both earlier
    # requests; one-to-one pairing gives it to the first request only.
    req = spark.createDataFrame([("x", "Open", "P", dt.datetime(2025, 1, 3))], schemas.REQUESTS)
    cache = spark.createDataFrame([("P", "9", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
                                  schemas.ADDRESS_CACHE)
    vio = spark.createDataFrame([(1, "9", dt.datetime(2025, 1, 1))], schemas.VIOLATIONS)
    assert _counts(temporal.count_later_violations(enrich.attach_parcel(req, cache), vio)) == {"x": 0}
    req2 = spark.createDataFrame([("a", "Open", "P", dt.datetime(2025, 1, 1)),
                                  ("b", "Open", "P", dt.datetime(2025, 1, 2))], schemas.REQUESTS)
    vio2 = spark.createDataFrame([(1, "9", dt.datetime(2025, 1, 3))], schemas.VIOLATIONS)
    wp = enrich.attach_parcel(req2, cache)
    assert _counts(temporal.count_later_violations(wp, vio2)) == {"a": 1, "b": 1}
    assert [(r.service_request_id, r.cartodb_id) for r in temporal.match_one_to_one(wp, vio2).collect()] == [("a", 1)]


def _random_case(seed: int, n_req: int = 300, n_vio: int = 600):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)

    def when():
        # Coarse times make ties and shared buckets common.
        return base + dt.timedelta(hours=rnd.randrange(0, 24 * 20, 3)) if rnd.random() > 0.03 else None

    parcels = ["P0"] * 6 + [f"P{i}" for i in range(1, 12)] + ["", None]
    reqs = [(f"r{i:04d}", rnd.choice(parcels), when()) for i in range(n_req)]
    vios = [(i, rnd.choice(parcels), when()) for i in range(n_vio)]
    return reqs, vios


def _brute_counts(reqs, vios):
    out = {}
    for rid, p, t in reqs:
        if p is None or p == "":
            continue
        out[rid] = sum(1 for _, vp, vt in vios if vp == p and vt is not None and t is not None and vt > t)
    return out


def _brute_fifo(reqs, vios):
    pairs = set()
    by_parcel = {}
    for rid, p, t in reqs:
        if p and t is not None:
            by_parcel.setdefault(p, []).append((t, rid))
    for p in by_parcel:
        queue = sorted(by_parcel[p])
        taken = [False] * len(queue)
        for vid, vp, vt in sorted((v for v in vios if v[1] == p and v[2] is not None), key=lambda v: (v[2], v[0])):
            for i, (rt, rid) in enumerate(queue):
                if not taken[i] and rt < vt:
                    taken[i] = True
                    pairs.add((rid, vid))
                    break
    return pairs


def _frames(spark, reqs, vios):
    wp = spark.createDataFrame(reqs, "service_request_id string, opa_account_num string, requested_datetime timestamp")
    v = spark.createDataFrame(vios, schemas.VIOLATIONS)
    return wp, v


@pytest.mark.parametrize("seed,bucket", [(1, 86400), (2, 3600), (3, 7 * 86400), (4, 1)])
def test_counts_equal_brute_force(spark, seed, bucket):
    reqs, vios = _random_case(seed)
    wp, v = _frames(spark, reqs, vios)
    assert _counts(temporal.count_later_violations(wp, v, bucket_seconds=bucket)) == _brute_counts(reqs, vios)


@pytest.mark.parametrize("seed,bucket", [(5, 86400), (6, 3600), (7, 5 * 86400)])
def test_first_after_within_and_prior_equal_brute_force(spark, seed, bucket):
    reqs, vios = _random_case(seed)
    wp, v = _frames(spark, reqs, vios)
    first = {r.service_request_id: (r.first_cartodb_id, r.lag_seconds)
             for r in temporal.first_violation_after(wp, v, bucket).collect()}
    within = {r.service_request_id: r.followups for r in temporal.violations_within(wp, v, 2, bucket).collect()}
    prior = {r.service_request_id: r.prior_count for r in temporal.prior_violations(wp, v, bucket).collect()}
    for rid, p, t in reqs:
        if not p:
            continue
        later = sorted((vt, vid) for vid, vp, vt in vios if vp == p and vt is not None and t is not None and vt > t)
        want_first = (later[0][1], int((later[0][0] - t).total_seconds())) if later else (None, None)
        assert first[rid] == want_first
        assert within[rid] == sum(1 for vt, _ in later if vt <= t + dt.timedelta(days=2))
        assert prior[rid] == sum(1 for _, vp, vt in vios if vp == p and vt is not None and t is not None and vt <= t)


@pytest.mark.parametrize("seed,bucket", [(8, 86400), (9, 3600), (10, 3 * 86400), (11, 10 * 86400)])
def test_one_to_one_equals_queue(spark, seed, bucket):
    reqs, vios = _random_case(seed)
    wp, v = _frames(spark, reqs, vios)
    got = {(r.service_request_id, r.cartodb_id) for r in temporal.match_one_to_one(wp, v, bucket).collect()}
    assert got == _brute_fifo(reqs, vios)


def test_counts_do_not_depend_on_partitioning(spark):
    reqs, vios = _random_case(12)
    wp, v = _frames(spark, reqs, vios)
    a = _counts(temporal.count_later_violations(wp.repartition(1), v.repartition(1)))
    b = _counts(temporal.count_later_violations(wp.repartition(7, "opa_account_num"), v.repartition(5)))
    assert a == b


@pytest.mark.parametrize("seed", [21, 22])
def test_one_to_one_with_dense_ties_equals_queue(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    times = [base + dt.timedelta(seconds=s) for s in (0, 1, 2, 86399, 86400, 86401, 3 * 86400)]
    reqs = [(f"r{i:03d}", rnd.choice(["P0", "P0", "P1"]), rnd.choice(times)) for i in range(150)]
    vios = [(i, rnd.choice(["P0", "P0", "P1"]), rnd.choice(times)) for i in range(150)]
    wp, v = _frames(spark, reqs, vios)
    got = {(r.service_request_id, r.cartodb_id) for r in temporal.match_one_to_one(wp, v).collect()}
    assert got == _brute_fifo(reqs, vios)
    assert _counts(temporal.count_later_violations(wp, v)) == _brute_counts(reqs, vios)


@pytest.mark.parametrize("seed,bucket", [(31, 86400), (32, 3600)])
def test_earlier_requests_within_equals_brute_force(spark, seed, bucket):
    reqs, _ = _random_case(seed)
    wp, _ = _frames(spark, reqs, [])
    got = {r.service_request_id: r.earlier_requests
           for r in temporal.earlier_requests_within(wp, 2, bucket).collect()}
    want = {}
    for rid, p, t in reqs:
        if p and t is not None:
            want[rid] = sum(1 for _, q, u in reqs
                            if q == p and u is not None and t - dt.timedelta(days=2) <= u < t)
    assert got == want


def test_hot_parcel_with_a_third_of_all_rows(spark):
    # One parcel holds a third of the violations and many requests, most of
    # them inside one day, so buckets and seconds are heavily shared.
    rnd = random.Random(41)
    base = dt.datetime(2025, 3, 1)

    def when(hot):
        span = 3600 if hot else 86400 * 30
        return base + dt.timedelta(seconds=rnd.randrange(0, span, 7))
    vios = [(i, "HOT" if i % 3 == 0 else f"P{i % 40}", when(i % 3 == 0)) for i in range(1500)]
    reqs = [(f"r{i:04d}", "HOT" if i % 2 == 0 else f"P{i % 40}", when(i % 2 == 0)) for i in range(400)]
    wp, v = _frames(spark, reqs, vios)
    assert _counts(temporal.count_later_violations(wp, v)) == _brute_counts(reqs, vios)
    got = {(r.service_request_id, r.cartodb_id) for r in temporal.match_one_to_one(wp, v).collect()}
    assert got == _brute_fifo(reqs, vios)
