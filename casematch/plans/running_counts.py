"""Later-violation counts that are brought up to date instead of being made anew.

Each load adds requests and violations. A stored request's count grows by the
new violations that are later, so stored violations are not read for it. They
are read only for new requests filed before the last stored violation; feeds
mostly arrive in time order, so these are few. Violations are kept as sums per
parcel and second, which is all that a count needs, and a stored sum is never
written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch import schemas
from casematch.operators import temporal
from casematch.operators.enrich import is_resolved
from casematch.sources.keyed_table import KeyedTable
from casematch.sources.sinks import store
from casematch.streaming.batch_tables import BATCH_COL, read_batches, write_batch

PARCEL = "opa_account_num"


class RunningCounts:
    """Resolved requests with their counts, and violation sums, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 64,
                 bucket_seconds: int = temporal.DEFAULT_BUCKET_SECONDS):
        self.spark, self.bucket_seconds = spark, bucket_seconds
        self.sums = f"{root}/violation_sums"
        self.counts = KeyedTable(spark, f"{root}/counts", schemas.COUNTED_REQUESTS, ["service_request_id"], PARCEL, parts)

    def add(self, requests_with_parcel: DataFrame, violations: DataFrame, step: int) -> DataFrame:
        """Add new requests and violations; return the counts that are new or may have changed.

        Rows must not have been added before. Steps rise from load to load; a
        repeated step gives the same result and adds nothing twice.
        """
        new = store(requests_with_parcel.where(is_resolved()).withColumn("violation_count", F.lit(0).cast("long"))
                    .select(*schemas.COUNTED_REQUESTS.fieldNames()), "new_requests")
        write_batch(violations.where(f"{PARCEL} is not null and casecreateddate is not null")
                    .groupBy(PARCEL, F.col("casecreateddate").alias("t")).agg(F.count(F.lit(1)).alias("n")), self.sums, step)
        sums = read_batches(self.spark, self.sums, schemas.VIOLATION_SUMS, before=step + 1)
        added, earlier = sums.where(F.col(BATCH_COL) == step), sums.where(F.col(BATCH_COL) < step)

        if self.counts.folders(step):
            last = earlier.agg(F.max("t").alias("last"))
            new = new.crossJoin(F.broadcast(last)).withColumn(
                "late", F.coalesce(F.col("requested_datetime") < F.col("last"), F.lit(False))).drop("last")
            late = temporal.add_later_sums(new.where("late").drop("late"), earlier, self.bucket_seconds)
            touched = self.counts.read(self.counts.parts_of(added), step).join(
                added.select(PARCEL).distinct(), PARCEL, "left_semi").select(*late.columns)
            new = store(new.where("not late").drop("late").unionByName(late).unionByName(touched), "touched")
        changed = store(temporal.add_later_sums(new, added, self.bucket_seconds), "changed")
        self.counts.upsert(changed, step)
        return changed.select(*schemas.MATCH_COUNTS.fieldNames())

    def read(self) -> DataFrame:
        """The counts: one row per resolved request."""
        return self.counts.read().select(*schemas.MATCH_COUNTS.fieldNames())
