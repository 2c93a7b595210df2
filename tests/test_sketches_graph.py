"""Sketch answers stay inside their stated bounds; parcel groups equal union-find."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from casematch import schemas
from casematch.operators import graph, sketches
from casematch.plans import queries
from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_addresses_within_five_percent(spark, folder):
    from casematch.plans.inputs import JobInputs
    from casematch.functions.times import utc_month
    req = JobInputs(spark, folder).requests
    exact = {r.m: r.n for r in req.where(F.col("address").isNotNull())
             .groupBy(utc_month("requested_datetime").alias("m")).agg(F.count_distinct("address").alias("n")).collect()}
    est = {r.request_month: r.distinct_addresses for r in sketches.approx_distinct_addresses(req).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_lag_quantiles_within_rank_bounds(spark, folder):
    first = queries.first_violation_after(spark, folder)
    xs = sorted(r.lag_seconds / 86400 for r in first.where(F.col("lag_seconds").isNotNull()).collect())
    got = sketches.approx_lag_quantiles(first).first()
    n = len(xs)
    assert got.requests == n
    for q, est in ((0.5, got.p50), (0.9, got.p90)):
        lo = min(max(math.ceil((q - 0.01) * n), 1), n)
        hi = min(max(math.ceil((q + 0.01) * n), 1), n)
        assert xs[lo - 1] <= est <= xs[hi - 1]


def test_hot_parcels_bounds(spark, folder):
    from casematch.plans.inputs import JobInputs
    vio = JobInputs(spark, folder).violations
    n = vio.count()
    exact = {r.opa_account_num: r["count"] for r in vio.where((F.col("opa_account_num") != "")).groupBy(
        "opa_account_num").count().collect()}
    got = {r.opa_account_num: r.approx_count for r in sketches.approx_hot_parcels(vio).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def _union_find(groups):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for g in groups:
        for a in g[1:]:
            ra, rb = find(g[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for x in list(parent):
        comp.setdefault(find(x), set()).add(x)
    return {x: (min(c), len(c)) for c in comp.values() if len(c) >= 2 for x in c}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_linked_parcel_groups_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    rows, groups = [], []
    for i in range(120):
        cands = [f"{rnd.randrange(60):09d}" for _ in range(rnd.choice([1, 1, 2, 3]))]
        body = {"features": [{"properties": {"opa_account_num": c}} for c in cands] + [{"properties": {}}]}
        status = rnd.choice([200, 200, 200, 404])
        rows.append((i, "x", None, status, json.dumps(body)))
        if status == 200 and len(set(cands)) >= 2:
            groups.append(sorted(set(cands)))
    lookups = spark.createDataFrame(rows, schemas.ADDRESS_LOOKUPS)
    got = {r.opa_account_num: (r.group_id, r.group_size) for r in graph.linked_parcel_groups(spark, lookups).collect()}
    assert got == _union_find(groups)


def test_clean_and_regeocode_uses_fallback_spellings(spark):
    import datetime as dt
    from casematch.operators import enrich
    t = dt.datetime(2025, 3, 1)
    req = spark.createDataFrame([("1", "Open", "12 main st - tenant says no heat", t),
                                 ("2", "Open", "12 MAIN ST UNIT 4", t), ("3", "Open", "12 MAIN ST", t),
                                 ("4", "Open", "9 ELM  AVE ", t), ("5", "Open", "77 NOWHERE RD", t)],
                                schemas.REQUESTS)
    cache = spark.createDataFrame([("12 MAIN ST", "000000012", t, t), ("77 NOWHERE RD", "", t, t)],
                                  schemas.ADDRESS_CACHE)
    ok = '{"features":[{"properties":{"opa_account_num":"000000009"}}]}'
    lookups = spark.createDataFrame([(1, "9 ELM AVE", t, 200, ok)], schemas.ADDRESS_LOOKUPS)
    got = {r.address: (r.cleaned_address, r.opa_account_num, r.rule)
           for r in enrich.regeocode_with_fallbacks(req, cache, lookups).collect()}
    assert got == {"12 main st - tenant says no heat": ("12 MAIN ST", "000000012", "folded"),
                   "12 MAIN ST UNIT 4": ("12 MAIN ST", "000000012", "no_unit"),
                   "9 ELM  AVE ": ("9 ELM AVE", "000000009", "folded")}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_clean_and_regeocode_only_repairs_unresolved_addresses(spark, sf):
    from casematch.operators import enrich
    from casematch.plans.inputs import JobInputs
    x = JobInputs(spark, data_dir(sf))
    out = queries.clean_and_regeocode(spark, data_dir(sf)).collect()
    answers = {r.address: r.opa_account_num for r in enrich.known_answers(x.enriched_cache, x.lookups).collect()}
    per_address = {r.address: r["count"] for r in x.requests.where(F.col("address").isNotNull())
                   .groupBy("address").count().collect()}
    assert out, "expected some repaired addresses"
    for r in out:
        assert r.address not in answers and r.address in per_address
        assert answers[r.cleaned_address] == r.opa_account_num
        assert r.requests == per_address[r.address]
        assert r.rule in ("folded", "no_unit")
