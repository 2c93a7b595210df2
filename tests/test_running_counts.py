"""Counts and tables that are updated load by load equal those made in one go."""

import datetime as dt
import pathlib
import random

import pytest

from casematch import schemas
from casematch.operators import enrich, loads, summary, temporal
from casematch.plans import history, queries, running_counts
from casematch.sources.keyed_table import KeyedTable
from casematch.sources.tables import read_table
from conftest import data_dir
from fixtures import t


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    time = lambda: t(1) + dt.timedelta(seconds=rng.randrange(40) * 20_000)
    parcel = lambda: rng.choice(["hot", "hot", "hot", "a", "b", "c", "", None])
    requests = [(f"r{i}", "x", rng.choice([time(), time(), None]), parcel()) for i in range(n)]
    return requests, [(i, parcel(), rng.choice([time(), time(), None])) for i in range(2 * n)]


REQUESTS = "service_request_id string, address string, requested_datetime timestamp, opa_account_num string"


def _as_tuples(df):
    return sorted(map(tuple, df.select(*schemas.MATCH_COUNTS.fieldNames()).collect()))


def test_keyed_table_writes_only_the_parts_it_touches(spark, tmp_dir):
    table = KeyedTable(spark, tmp_dir, schemas.MATCH_COUNTS, ["service_request_id"], "service_request_id", parts=16)
    rows = lambda ids, n: spark.createDataFrame([(f"k{i}", "p", n) for i in ids], schemas.MATCH_COUNTS)
    assert table.read().count() == 0
    table.upsert(rows(range(100), 1), 1)
    first = table.folders()
    table.upsert(rows([3, 200], 2), 2)
    moved = {p for p, folder in table.folders().items() if first.get(p) != folder}
    assert moved == set(table.parts_of(rows([3, 200], 2)))
    want = {f"k{i}": 1 for i in range(100)} | {"k3": 2, "k200": 2}
    assert {r.service_request_id: r.violation_count for r in table.read().collect()} == want
    table.upsert(rows([5], 9), 2)           # a repeated step changes nothing
    table.upsert(rows([], 9), 3)
    assert table.read().count() == len(want) and table.read(before=2).count() == 100


def test_running_counts_equal_a_full_count(spark, tmp_dir):
    requests, violations = _rows(1, 120)
    frames = (lambda lo, hi: spark.createDataFrame(requests[lo:hi], REQUESTS),
              lambda lo, hi: spark.createDataFrame(violations[2 * lo:2 * hi], schemas.VIOLATIONS))
    state = running_counts.RunningCounts(spark, tmp_dir, parts=4)
    for step, (lo, hi) in enumerate([(0, 80), (80, 80), (80, 120)]):
        state.add(frames[0](lo, hi), frames[1](lo, hi), step)
    state.add(frames[0](80, 120), frames[1](80, 120), 2)     # repeated after a failure
    assert _as_tuples(state.counts.read()) == _as_tuples(temporal.count_later_violations(frames[0](0, 120), frames[1](0, 120)))


def test_a_load_counts_only_the_parcels_it_touches(spark, tmp_dir):
    requests = spark.createDataFrame([(f"r{p}", "x", t(1), p) for p in "abcd"], REQUESTS)
    state = running_counts.RunningCounts(spark, tmp_dir, parts=4)
    state.add(requests, spark.createDataFrame([(1, "a", t(2))], schemas.VIOLATIONS), 0)
    changed = state.add(requests.limit(0), spark.createDataFrame([(2, "c", t(3)), (3, "zz", t(3))], schemas.VIOLATIONS), 1)
    assert [tuple(r) for r in changed.collect()] == [("rc", "c", 1)]


def _stored_files(folder):
    return {str(f): f.stat().st_mtime_ns for f in pathlib.Path(folder).rglob("*.parquet")}


def test_a_load_writes_no_stored_violation_again(spark, tmp_dir):
    requests = spark.createDataFrame([(f"r{i}", "x", t(1), "a") for i in range(3)], REQUESTS)
    first = [(i, "a", t(2) + dt.timedelta(seconds=i)) for i in range(500)]
    state = running_counts.RunningCounts(spark, tmp_dir, parts=1)
    state.add(requests, spark.createDataFrame(first, schemas.VIOLATIONS), 0)
    before = _stored_files(f"{tmp_dir}/violation_sums")
    late = spark.createDataFrame([("late", "x", t(1), "a"), ("last", "x", t(9), "a")], REQUESTS)
    state.add(late, spark.createDataFrame([(900, "a", t(3))], schemas.VIOLATIONS), 1)
    written = [f for f in _stored_files(f"{tmp_dir}/violation_sums") if f not in before]
    assert written and spark.read.parquet(*written).count() == 1
    assert {r.service_request_id: r.violation_count for r in state.read().collect()} == {
        "r0": 501, "r1": 501, "r2": 501, "late": 501, "last": 0}


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_later_violations_are_all_pairs(spark, block_rows):
    requests, violations = _rows(2, 60)
    got = temporal.later_violations(spark.createDataFrame(requests, REQUESTS),
                                    spark.createDataFrame(violations, schemas.VIOLATIONS), block_rows)
    want = set()
    for key, _, asked, parcel in requests:
        if parcel:
            later = [v for v, p, at in violations if p == parcel and asked and at and at > asked]
            want |= {(key, v) for v in later or [None]}
    found = [(r.service_request_id, r.cartodb_id) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_pairs_of_a_busy_parcel_load_violations_once_and_bound_the_blocks(spark):
    loaded = spark.sparkContext.accumulator(0)

    def load(row):
        loaded.add(1)
        return row

    rows = [(i, "hot", t(2) + dt.timedelta(seconds=i)) for i in range(300)]
    violations = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(load), schemas.VIOLATIONS)
    asked = {"early": t(1), "late": t(2) + dt.timedelta(seconds=298), "last": t(9), "untimed": None}
    requests = spark.createDataFrame([(key, "x", at, "hot") for key, at in asked.items()], REQUESTS)
    got = temporal.later_violations(requests, violations, block_rows=1, max_blocks=8).collect()
    assert loaded.value == len(rows)
    assert sorted((r.service_request_id, r.cartodb_id) for r in got if r.cartodb_id is not None) == (
        [("early", i) for i in range(300)] + [("late", 299)])
    assert sorted(r.service_request_id for r in got if r.cartodb_id is None) == ["last", "untimed"]
    busy = temporal._busy_parcels(spark.createDataFrame(rows, schemas.VIOLATIONS), block_rows=1, max_blocks=8)
    assert [tuple(r) for r in busy.collect()] == [("hot", rows[-1][2], 8)]


def test_stopped_lookups_go_on_with_the_ranges_not_stored(spark, tmp_dir):
    requests = spark.createDataFrame([(f"r{i}", "Open", f"street {i % 40}", t(1)) for i in range(60)], schemas.REQUESTS)
    cache = spark.createDataFrame([("street 1", "", t(1), t(1))], schemas.ADDRESS_CACHE)
    asked = []

    def resolve(addresses, stop_after=None):
        if len(asked) == stop_after:
            raise InterruptedError
        asked.append({r.address for r in addresses.collect()})
        return addresses.selectExpr("address", "'p' as opa_account_num")

    path = f"{tmp_dir}/outcomes"
    with pytest.raises(InterruptedError):
        enrich.look_up_pending(requests, cache, lambda a: resolve(a, 2), path, t(2), range_rows=10)
    found = enrich.look_up_pending(requests, cache, resolve, path, t(2), range_rows=10)
    addresses = {f"street {i}" for i in range(40)} - {"street 1"}
    assert len(asked) > 3 and sorted(a for part in asked for a in part) == sorted(addresses)
    assert sorted(r.address for r in found.collect()) == sorted(addresses)


def test_history_equals_full_loads_up_to_each_run(spark):
    folder = data_dir("sf0.001")
    runs = {r.run_date: r for r in queries.report_history(spark, folder).collect()}
    raw_req, raw_vio = (read_table(spark, folder, n) for n in ("service_requests", "code_violations"))
    cache = queries.enrich_addresses(spark, folder)
    days = sorted(runs)
    for day in (days[len(days) // 3], days[-1]):
        so_far = [history.loaded_with_run(raw, load).where(f"run_date <= date'{day}'")
                  for raw, load in ((raw_req, loads.load_requests), (raw_vio, loads.load_violations))]
        counts = temporal.count_later_violations(enrich.attach_parcel(so_far[0], cache), so_far[1])
        want = summary.outcome_summary(so_far[0], counts).first()
        assert {k: runs[day][k] for k in want.asDict()} == want.asDict() and runs[day].counts_written == counts.count()


def test_second_calls_make_no_lookups_and_add_no_run(spark, monkeypatch):
    folder = data_dir("sf0.001")
    first = queries.request_outcome_report(spark, folder).collect(), queries.report_history(spark, folder).count()
    monkeypatch.setattr(enrich, "resolve_from_call_log", lambda *a: pytest.fail("an address was looked up again"))
    assert (queries.request_outcome_report(spark, folder).collect(), queries.report_history(spark, folder).count()) == first


def test_a_recount_loads_each_raw_feed_once(spark, monkeypatch):
    loaded = []
    for name in ("load_requests", "load_violations"):
        load = getattr(loads, name)
        monkeypatch.setattr(loads, name, lambda *a, _name=name, _load=load, **k: loaded.append(_name) or _load(*a, **k))
    assert queries.recount_after_load(spark, data_dir("sf0.001")).count() > 0
    assert sorted(loaded) == ["load_requests", "load_violations"]
