"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of one row per distinct text, bucketed and sorted
by digest. A new batch is reduced to one row per digest, compared with the
index by a sort-merge anti join that leaves the index unshuffled, and only
digests not seen before are appended. Adding a batch again changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch.sources.sinks import store

INDEX_SCHEMA = "digest BINARY, keep_id BIGINT, copies BIGINT"


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """An index folder that any session can open again.

    ``buckets`` is part of the folder's layout: open an index with the number
    it was made with. Choose it so that a bucket fits a task (a row takes
    about 50 bytes).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.location = f"{path.rstrip('/')}/digest_buckets_{buckets}"
        self.name = "digest_index_" + hashlib.sha256(self.location.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.location}'")

    def table(self) -> DataFrame:
        """The index as a bucketed table."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Append the batch's unseen texts; say for every row of the batch whether it stays.

        Returns one row per input row: ``id_col``, digest, keep_id, group_size, kept.
        Of equal texts in one batch the largest id stays; a text stored by an
        earlier batch keeps its stored id, so later copies go. group_size counts
        the copies in the batch that stored the text. Rows without an id stay
        only if no row of their text has one. An empty batch gives no rows.
        """
        rows = store(docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest")),
                     "digests")
        batch = rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        fresh = batch.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        fresh.select("digest", "keep_id", "copies").write.insertInto(self.name)
        # Read by path, without its buckets: both sides of the join are then shuffled, and adaptive
        # execution can split the rows of a text that holds a large part of the batch.
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(self.location)
        return (rows.join(index, "digest")
                .select(F.col("id").alias(id_col), "digest", "keep_id", F.col("copies").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")))
