"""Continuous application of address-service calls to the address cache.

Every call replaces its address's cache row with the parcel it yields and
``created_at = updated_at = fetched_at``; the last call wins. Each batch
appends the latest call per address to a log; the cache is the newest log
row per address over the starting cache (merge on read). ``compact`` writes
that view as a plain table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from casematch import schemas
from casematch.functions.lookup import parsed_lookup
from casematch.streaming.batch_tables import BATCH_COL, read_batches, write_batch
from casematch.streaming.ingest import read_landing

LOG_SCHEMA = StructType(list(schemas.ADDRESS_CACHE.fields) + [StructField("lookup_id", LongType(), True)])


def latest_call_rows(calls: DataFrame) -> DataFrame:
    """Cache rows for the latest call per address among ``calls``."""
    p = parsed_lookup("http_status", "body")
    rows = calls.select("address", p["opa_account_num"].alias("opa_account_num"),
                        F.col("fetched_at").alias("created_at"), F.col("fetched_at").alias("updated_at"),
                        "lookup_id")
    return (rows.groupBy("address")
            .agg(F.max_by(F.struct("opa_account_num", "created_at", "updated_at", "lookup_id"),
                          F.struct("updated_at", "lookup_id")).alias("_r"))
            .select("address", "_r.*"))


def start_cache_updates(spark: SparkSession, landing: str, log_table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, path_glob: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    def apply(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(latest_call_rows(batch_df), log_table, batch_id)

    w = (read_landing(spark, landing, schemas.ADDRESS_LOOKUPS, max_files_per_trigger, path_glob)
         .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_cache(spark: SparkSession, base_cache: DataFrame, log_table: str) -> DataFrame:
    """The cache: per address the newest call row, else the starting row."""
    log = read_batches(spark, log_table, LOG_SCHEMA)
    base = base_cache.select("address", "opa_account_num", "created_at", "updated_at",
                             F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("o_t"),
                             F.lit(None).cast("long").alias("o_id"))
    called = log.select("address", "opa_account_num", "created_at", "updated_at", F.lit(1).alias("src"),
                        F.col("updated_at").alias("o_t"), F.col("lookup_id").alias("o_id"))
    both = base.unionByName(called)
    return (both.groupBy("address")
            .agg(F.max_by(F.struct("opa_account_num", "created_at", "updated_at"),
                          F.struct("src", "o_t", "o_id")).alias("_r"))
            .select("address", "_r.*"))


def compact(spark: SparkSession, base_cache: DataFrame, log_table: str, out_path: str) -> DataFrame:
    """Write the merged cache as a new plain table and return it."""
    current_cache(spark, base_cache, log_table).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schemas.ADDRESS_CACHE).parquet(out_path)


__all__ = ["BATCH_COL", "compact", "current_cache", "latest_call_rows", "start_cache_updates"]
