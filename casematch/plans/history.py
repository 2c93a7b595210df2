"""The report figures as they stood after every fetch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casematch.functions.text import safe_percent
from casematch.functions.times import utc_date
from casematch.operators import enrich, loads, summary, temporal
from casematch.operators.enrich import is_resolved
from casematch.sources.sinks import store

# Rows of one run, then figures that add up over the runs.
PER_RUN = ["requests_read", "violations_read", "new_requests", "new_violations", "new_addresses"]
SO_FAR = ["total_requests", "counts_written", "matched_requests", "open_requests"]


def loaded_with_run(raw: DataFrame, load, *args) -> DataFrame:
    """The loaded table with ``run_date``, the UTC day of the fetch run that first loaded each row."""
    return load(raw.withColumn("run_date", utc_date("fetched_at")), *args, extra_columns=["run_date"])


def run_history(raw_requests: DataFrame, raw_violations: DataFrame, requests: DataFrame, violations: DataFrame,
                prior_cache: DataFrame, cache: DataFrame,
                bucket_seconds: int = temporal.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per fetch run (``run_date``): what it read and loaded, and the report figures after it.

    ``requests`` and ``violations`` carry the run that loaded each row. No run is
    replayed: a row counts from its own run on, and a request counts as matched
    from the first run after which it and a later violation are both loaded.
    Only per-run sums are added up in order, one row per run.
    """
    resolved = store(enrich.attach_parcel(requests, cache, "run_date").where(is_resolved()), "resolved")
    matched = temporal.matched_since(resolved, violations, "run_date", bucket_seconds)
    pending = (requests.where("address is not null").groupBy("address").agg(F.min("run_date").alias("run_date"))
               .join(prior_cache.select("address"), "address", "left_anti"))
    rows = {
        "requests_read": raw_requests.select(utc_date("fetched_at").alias("run_date")),
        "violations_read": raw_violations.select(utc_date("fetched_at").alias("run_date")),
        "new_requests": requests, "new_violations": violations, "new_addresses": pending,
        "total_requests": requests, "counts_written": resolved,
        "matched_requests": matched.where("matched_since is not null").select(F.col("matched_since").alias("run_date")),
        "open_requests": requests.where(summary.is_open()),
    }
    counted = None
    for name, df in rows.items():
        part = df.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).withColumn("figure", F.lit(name))
        counted = part if counted is None else counted.unionByName(part)
    runs = counted.groupBy("run_date").agg(*[
        F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("n"))), F.lit(0)).alias(name) for name in rows])
    up_to = Window.partitionBy(F.lit(0)).orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.select("run_date", *PER_RUN, *[F.sum(c).over(up_to).alias(c) for c in SO_FAR])
    return runs.select("*", safe_percent("matched_requests", "total_requests").alias("pct_matched"),
                       safe_percent("open_requests", "total_requests").alias("pct_open"))
