"""The whole job: written tables, the report file, re-runs and resumption."""

import datetime as dt
import glob

import pytest

from casematch import schemas
from casematch.operators import summary
from casematch.plans import jobs, queries
from conftest import data_dir


def test_report_layout(spark):
    s = spark.createDataFrame([(45656, 19631, 18374, 19631 / 45656 * 100, 18374 / 45656 * 100)],
                              schemas.OUTCOME_SUMMARY)
    lines = [r.line for r in summary.report_lines(s, dt.datetime(2026, 1, 14, 1, 56, 7)).orderBy("line_no").collect()]
    assert lines == [
        "311 Service Requests Report", "Generated: 2026-01-14 01:56:07", "=" * 50, "",
        "Total Service Requests: 45,656", "",
        "Service Requests with Code Violations: 19,631 (43.0%)", "",
        "Service Requests with Status 'Open': 18,374 (40.2%)",
    ]


def test_zero_requests_give_zero_shares(spark):
    req = spark.createDataFrame([], schemas.REQUESTS)
    counts = spark.createDataFrame([], schemas.MATCH_COUNTS)
    r = summary.outcome_summary(req, counts).first()
    assert (r.total_requests, r.matched_requests, r.open_requests, r.pct_matched, r.pct_open) == (0, 0, 0, 0.0, 0.0)


def test_job_rerun_makes_no_new_lookups(spark, tmp_dir):
    folder = data_dir("sf0.001")
    first = jobs.run_outcome_job(spark, folder, f"{tmp_dir}/run1")
    assert first["lookups"].count() > 0
    report = "".join(open(p).read() for p in sorted(glob.glob(f"{first['report_dir']}/part-*")))
    assert report.count("\n") == 9 and report.endswith("\n")
    second = jobs.run_outcome_job(spark, folder, f"{tmp_dir}/run2",
                                  prior_cache=first["cache"], prior_counts=first["counts"])
    assert second["lookups"].count() == 0
    assert second["summary"].collect() == first["summary"].collect()
    assert sorted(map(tuple, second["counts"].collect())) == sorted(map(tuple, first["counts"].collect()))
    assert queries.outcome_summary(spark, folder).collect() == first["summary"].collect()


def test_stopped_run_resumes_from_written_stages(spark, tmp_dir, monkeypatch):
    folder = data_dir("sf0.001")
    run = f"{tmp_dir}/run"

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as m:   # the job stops after it has stored the lookups
        m.setattr(jobs.temporal, "count_later_violations", stop)
        with pytest.raises(InterruptedError):
            jobs.run_outcome_job(spark, folder, run)
    with monkeypatch.context() as m:   # neither loads nor lookups are made again
        m.setattr(jobs.loads, "load_requests", stop)
        m.setattr(jobs.enrich, "resolve_from_call_log", stop)
        tables = jobs.run_outcome_job(spark, folder, run)
    assert tables["summary"].collect() == queries.outcome_summary(spark, folder).collect()
    counts = {r.stage: r.row_count for r in tables["row_counts"].collect()}
    assert len(counts) == 6 and counts["addresses_looked_up"] == tables["lookups"].count() > 0
    with pytest.raises(ValueError, match="begun with"):
        jobs.run_outcome_job(spark, folder, run, as_of=dt.datetime(2026, 2, 1))
