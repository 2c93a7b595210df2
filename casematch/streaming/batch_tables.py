"""Tables written one micro-batch at a time.

A table is a folder of ``batch=<id>`` sub-folders. Batch N reads only the
batches before it (partition pruning on ``batch``). It writes to a hidden
attempt folder and renames that to ``batch=N`` once the write finished; a
repeated batch whose folder is already in place writes nothing, since the
same input offsets give the same rows. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casematch.sources.sinks import move_into_place, path_exists

BATCH_COL = "batch"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows of batch ``batch_id`` once."""
    spark = df.sparkSession
    final = f"{table}/{BATCH_COL}={batch_id}"
    if path_exists(spark, f"{final}/_SUCCESS"):
        return
    attempt = f"{table}/_attempts/{BATCH_COL}={batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    move_into_place(spark, attempt, final)


def read_batches(spark: SparkSession, table: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """All rows of the table (or of the batches before ``before``) with their batch id."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType(), True)])
    if not path_exists(spark, table):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", table).parquet(table)
    return df if before is None else df.where(F.col(BATCH_COL) < before)


def latest_per_key(df: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """One row per key: the one from the newest batch (then by ``order``)."""
    cols = [c for c in df.columns if c not in (key, BATCH_COL)]
    by = F.struct(F.col(BATCH_COL), *[F.col(c) for c in (order or [])])
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), by).alias("_r")).select(key, "_r.*")
