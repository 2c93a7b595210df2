"""Reading input tables with declared schemas.

Every input is read with its schema from ``casematch.schemas`` so that a job
never infers types from data, and Parquet scans get column pruning and
filter pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casematch.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_path(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table from a path, with a schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
