"""Physical plans: no pair explosion or Python in the core, pushdown at scans."""

import contextlib
import io

from casematch.plans import queries
from conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_match_plan_has_no_nested_loop_or_python(spark):
    plan = _plan(queries.match_violations(spark, data_dir("sf0.001")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_one_to_one_plan_has_no_nested_loop(spark):
    plan = _plan(queries.match_one_to_one(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_request_scan_prunes_columns_and_pushes_filters(spark):
    df = queries.requests_as_of_fetch(spark, data_dir("sf0.001"))
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "LessThanOrEqual(fetched_at" in pushed and "EqualTo(agency_responsible,License & Inspections)" in pushed
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]
