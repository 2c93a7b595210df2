"""Stored tables that are changed by key without writing them anew.

Plain Parquet has no update in place. Here a table is dealt by a hash of one
column into parts, each a folder of its own, and a small list names the folder
that currently holds each part. A change writes new folders for the parts it
touches and then a new list; the other parts stay where they are, and readers
of an older list are not disturbed. Lists are numbered by the caller's steps, so
a step that is repeated after a failure changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casematch.sources.sinks import child_names, move_into_place


class KeyedTable:
    """A table with unique ``key`` columns, dealt into ``parts`` by the column ``placed_by``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: list[str], placed_by: str,
                 parts: int = 64):
        self.spark, self.root, self.schema, self.key = spark, root, schema, key
        self.part = F.pmod(F.xxhash64(placed_by), F.lit(parts)).cast("int")

    def _steps(self) -> list[int]:
        return sorted(int(name) for name in child_names(self.spark, f"{self.root}/lists"))

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Part -> folder, from the newest list or the newest of a step below ``before``."""
        steps = [s for s in self._steps() if before is None or s < before]
        if not steps:
            return {}
        return {r.part: r.folder for r in self.spark.read.parquet(f"{self.root}/lists/{steps[-1]}").collect()}

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts in which rows with these values of the placing column belong; one number a part reaches the driver."""
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def read(self, parts: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or only the given parts of it."""
        folders = self.folders(before)
        chosen = [f for p, f in folders.items() if parts is None or p in parts]
        return self.spark.read.schema(self.schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], self.schema)

    def upsert(self, batch: DataFrame, step: int) -> None:
        """Replace stored rows by key with those of ``batch`` (one row per key) and add the others.

        ``batch`` is read several times, so it should be a stored table.
        """
        if step in self._steps():
            return
        touched = self.parts_of(batch)
        batch = batch.select(*self.schema.fieldNames())
        kept = self.read(touched, step).join(batch.select(*self.key), self.key, "left_anti").select(*batch.columns)
        folder = f"{self.root}/data/{step}-{uuid.uuid4().hex}"
        if touched:
            (kept.unionByName(batch).withColumn("part", self.part).repartition(len(touched), "part")
             .write.partitionBy("part").parquet(folder))
        folders = self.folders(step) | {p: f"{folder}/part={p}" for p in touched}
        attempt = f"{self.root}/attempts/{uuid.uuid4().hex}"
        self.spark.createDataFrame(list(folders.items()), "part int, folder string").coalesce(1).write.parquet(attempt)
        move_into_place(self.spark, attempt, f"{self.root}/lists/{step}")
