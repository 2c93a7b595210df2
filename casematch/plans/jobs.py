"""The whole job, from raw records to the written report, as stages that
each write one table and the next stage reads back.

Every stage writes a fresh attempt folder under the run folder; a stage that
already has a finished attempt (with Spark's ``_SUCCESS`` marker) is not run
again, so a stopped run resumes where it stopped and never repeats stored
lookups. The run folder also keeps the run's parameters, and a run is not
resumed with others, since its stored tables would not fit them. Unfinished
attempts are left alone, never deleted. Reading each stage's output back from
storage also cuts the lineage between stages, so a lost executor recomputes at most
one stage.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch import schemas
from casematch.operators import enrich, loads, summary, temporal
from casematch.plans.inputs import DEFAULT_AS_OF
from casematch.sources.sinks import finished_attempt
from casematch.sources.tables import read_path, read_table


@dataclass(frozen=True)
class RunLayout:
    """Where one run of the job writes its tables."""
    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


def _stage(spark: SparkSession, df_fn, stage_dir: str, schema=None) -> DataFrame:
    """The stage's finished output, writing a new attempt when there is none."""
    done = finished_attempt(spark, stage_dir)
    if done is None:
        done = f"{stage_dir}/attempt-{uuid.uuid4().hex}"
        df_fn().write.parquet(done)
    return read_path(spark, done, schema)


def _keep_parameters(spark: SparkSession, stage_dir: str, **parameters) -> None:
    """Store the run's parameters; raise ``ValueError`` when it was begun with others."""
    own = json.dumps(parameters, default=str, sort_keys=True)
    begun = _stage(spark, lambda: spark.createDataFrame([(own,)], "parameters string"), stage_dir).first()[0]
    if begun != own:
        raise ValueError(f"this run was begun with {begun}; it cannot go on with {own}")


def _report_stage(spark: SparkSession, lines: DataFrame, stage_dir: str) -> str:
    """Write the report text once per run; returns the folder holding it."""
    done = finished_attempt(spark, stage_dir)
    if done is None:
        done = f"{stage_dir}/attempt-{uuid.uuid4().hex}"
        lines.orderBy("line_no").select(F.col("line").alias("value")).coalesce(1).write.text(done)
    return done


def run_outcome_job(spark: SparkSession, folder: str, run_root: str,
                    as_of: datetime = DEFAULT_AS_OF, fresh: bool = False,
                    start: datetime = loads.DEFAULT_START, end: datetime = loads.DEFAULT_END,
                    agency: str = loads.DEFAULT_AGENCY,
                    bucket_seconds: int = temporal.DEFAULT_BUCKET_SECONDS,
                    prior_cache: DataFrame | None = None,
                    prior_counts: DataFrame | None = None,
                    lookup_table: str | None = None) -> dict[str, DataFrame]:
    """Load, enrich, match, upsert, summarise and write the report.

    ``folder`` holds the raw tables and, unless ``prior_cache`` and
    ``prior_counts`` are given (for example the tables of an earlier run),
    the state of earlier runs as ``address_cache`` and ``counts_snapshot``.
    With ``fresh`` that state is taken as empty, which rebuilds every table
    from scratch. Lookups go to ``lookup_table``, by default one of this run;
    runs that share a table never repeat each other's lookups. Returns the written tables as DataFrames, with the summary
    under ``summary`` and the rows of every stage under ``row_counts``.
    """
    out = RunLayout(run_root)
    _keep_parameters(spark, out.parameters, folder=folder, as_of=as_of, fresh=fresh, start=start, end=end,
                     agency=agency, own_cache=prior_cache is not None, own_counts=prior_counts is not None)
    raw_req = read_table(spark, folder, "service_requests")
    raw_vio = read_table(spark, folder, "code_violations")
    lookups = read_table(spark, folder, "address_lookups")

    requests = _stage(spark, lambda: loads.load_requests(raw_req, start, end, agency),
                      out.requests, schemas.REQUESTS)
    violations = _stage(spark, lambda: loads.load_violations(raw_vio, start, end),
                        out.violations, schemas.VIOLATIONS)

    if fresh:
        prior_cache = spark.createDataFrame([], schemas.ADDRESS_CACHE)
        prior_counts = spark.createDataFrame([], schemas.VIOLATION_COUNTS)
    else:
        if prior_cache is None:
            prior_cache = read_table(spark, folder, "address_cache")
        if prior_counts is None:
            prior_counts = read_table(spark, folder, "counts_snapshot")

    # Only addresses absent from the prior cache are resolved; their outcomes are
    # a further part of the cache, whose stored rows are not written again.
    new_lookups = enrich.look_up_pending(requests, prior_cache, lambda a: enrich.resolve_from_call_log(a, lookups),
                                         lookup_table or out.lookups, as_of)
    cache = prior_cache.select(*schemas.ADDRESS_CACHE.fieldNames()).unionByName(
        new_lookups.select(*schemas.ADDRESS_CACHE.fieldNames()))

    fresh_counts = _stage(
        spark, lambda: temporal.count_later_violations(
            enrich.attach_parcel(requests, cache), violations, bucket_seconds),
        out.fresh_counts, schemas.MATCH_COUNTS)
    counts = _stage(spark, lambda: upsert_counts(prior_counts, fresh_counts, as_of),
                    out.counts, schemas.VIOLATION_COUNTS)

    result = summary.outcome_summary(requests, counts)
    report_dir = _report_stage(spark, summary.report_lines(result, as_of), out.report)
    tables = {"requests": requests, "violations": violations, "lookups": new_lookups,
              "cache": cache, "fresh_counts": fresh_counts, "counts": counts, "summary": result}
    row_counts = _stage(spark, lambda: stage_row_counts(spark, folder, tables), out.row_counts)
    return tables | {"row_counts": row_counts, "report_dir": report_dir}


def upsert_counts(stored: DataFrame, fresh: DataFrame, as_of: datetime) -> DataFrame:
    """Stored counts without a fresh row, unchanged, plus fresh rows stamped as_of."""
    stamped = enrich.stamp(fresh.select("service_request_id", "opa_account_num", "violation_count"), as_of)
    return (stored.select(*schemas.VIOLATION_COUNTS.fieldNames())
            .join(fresh.select("service_request_id"), "service_request_id", "left_anti")
            .unionByName(stamped))


def stage_row_counts(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per stage from the raw inputs and the tables a run wrote.

    Each count is a distributed aggregate; only the six totals meet.
    """
    def n(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(stage).alias("stage"), "row_count")

    parts = [n("requests_read", read_table(spark, folder, "service_requests")),
             n("requests_loaded", tables["requests"]),
             n("violations_read", read_table(spark, folder, "code_violations")),
             n("violations_loaded", tables["violations"]),
             n("addresses_looked_up", tables["lookups"]),
             n("counts_written", tables["fresh_counts"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.coalesce(1)
