"""Continuous first-wins loads of raw request and violation records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casematch import schemas
from casematch.operators import loads
from casematch.streaming.batch_tables import read_batches, write_batch

SOURCES = {
    "requests": (schemas.RAW_REQUESTS, schemas.REQUESTS, "service_request_id"),
    "violations": (schemas.RAW_VIOLATIONS, schemas.VIOLATIONS, "cartodb_id"),
}


def read_landing(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 path_glob: str | None = None) -> DataFrame:
    """Raw records as a stream of the Parquet files landing under ``path``."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        r = r.option("pathGlobFilter", path_glob)
    return r.parquet(path)


def first_wins_batch(kind: str, raw_batch: DataFrame, start: datetime, end: datetime,
                     agency: str | None) -> DataFrame:
    """One row per key of a raw batch, as the batch loads do."""
    if kind == "requests":
        return loads.load_requests(raw_batch, start, end, agency)
    return loads.load_violations(raw_batch, start, end)


def new_keys(spark: SparkSession, kind: str, batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Rows of a first-wins batch whose key no earlier batch stored."""
    _, stored_schema, key = SOURCES[kind]
    stored = read_batches(spark, table, stored_schema, before=batch_id)
    return batch.join(stored.select(key), key, "left_anti")


def start_ingest(spark: SparkSession, kind: str, landing: str, table: str, checkpoint: str,
                 start: datetime = loads.DEFAULT_START, end: datetime = loads.DEFAULT_END,
                 agency: str | None = loads.DEFAULT_AGENCY, max_files_per_trigger: int | None = None,
                 path_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start loading ``kind`` ('requests' or 'violations') from a landing folder.

    Each micro-batch keeps the first fetched row per key among its valid rows
    and appends the keys that ``table`` does not hold yet.
    """
    raw_schema, _, _ = SOURCES[kind]

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        s = batch_df.sparkSession
        rows = new_keys(s, kind, first_wins_batch(kind, batch_df, start, end, agency), table, batch_id)
        write_batch(rows, table, batch_id)

    w = (read_landing(spark, landing, raw_schema, max_files_per_trigger, path_glob)
         .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stored_table(spark: SparkSession, kind: str, table: str) -> DataFrame:
    """The loaded table as of the last finished batch."""
    _, stored_schema, _ = SOURCES[kind]
    return read_batches(spark, table, stored_schema).drop("batch")
