"""A table stored in key order, from which any page is read without the rows before it.

The rows lie in key ranges, one folder each, and a small directory tells how
many rows each range holds. A page is found by adding up those numbers, so it
reads only the ranges it overlaps, however deep it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch.sources.sinks import finished_attempt

RANGES = "folder string, key_range int, n_rows long"


def store_in_ranges(spark: SparkSession, rows: Callable[[], DataFrame], key: str, root: str,
                    ranges: int | None = None) -> DataFrame:
    """The directory (folder, key_range, n_rows) of the table kept under ``root``; ``rows`` makes it on the first call.

    A write that was stopped leaves no directory, so the next call begins anew.
    """
    done = finished_attempt(spark, f"{root}/directory")
    if done is None:
        name = uuid.uuid4().hex
        folder, done = f"{root}/rows/{name}", f"{root}/directory/{name}"
        n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
        (rows().repartitionByRange(n, F.col(key).asc()).withColumn("key_range", F.spark_partition_id())
         .write.partitionBy("key_range").parquet(folder))
        (spark.read.schema("key_range int").parquet(folder).groupBy("key_range").agg(F.count(F.lit(1)).alias("n_rows"))
         .select(F.lit(folder).alias("folder"), "key_range", "n_rows").coalesce(1).write.parquet(done))
    return spark.read.schema(RANGES).parquet(done)


def read_page(directory: DataFrame, schema, key: str, offset: int, limit: int) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in key order (text in code-point order, a null key first).

    Keys must be unique. The directory has one row per range, so it is summed
    here. A page past the end, or of an empty table, has no rows.
    """
    spark = directory.sparkSession
    start, wanted, skip = 0, [], 0
    for r in directory.orderBy("key_range").collect():
        if start < offset + limit and start + r.n_rows > offset:
            skip = skip if wanted else offset - start
            wanted.append(r)
        start += r.n_rows
    if not wanted:
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", wanted[0].folder).schema(schema).parquet(
        *[f"{r.folder}/key_range={r.key_range}" for r in wanted])
    return rows.drop("key_range").orderBy(F.col(key).asc()).offset(skip).limit(limit)
