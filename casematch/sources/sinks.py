"""Table sinks: keyed appends, upserts as new versions, and the report file.

Plain Parquet has no MERGE and a plan must not overwrite the path it reads,
so keyed writes follow two rules:

* insert-if-absent appends only keys the target lacks; a re-run after a stop
  appends nothing twice because the anti join sees what was committed;
* an upsert writes the merged table to a new path; the caller moves its
  pointer to that version and the old version is never overwritten in place.

Nothing here deletes or overwrites a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch.sources.tables import read_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none when there is no such folder."""
    fs, hpath = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def finished_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The first sub-folder of ``stage_dir`` (by name) whose write finished (_SUCCESS)."""
    fs, hpath = _fs(spark, stage_dir)
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    for name in names:
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stage_dir}/{name}/_SUCCESS")):
            return f"{stage_dir}/{name}"
    return None


def move_into_place(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a finished folder to its final name; the final name must be free."""
    fs, hsrc = _fs(spark, src)
    hdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(hdst):
        raise FileExistsError(f"{dst} exists without a finished write; inspect it before re-running")
    fs.mkdirs(hdst.getParent())
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def ensure_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create an empty typed table at ``path`` unless one exists; return it."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return read_path(spark, path, schema)


def insert_if_absent(spark: SparkSession, batch: DataFrame, target_path: str,
                     key: str | list[str], schema) -> DataFrame:
    """Append the rows of ``batch`` whose key the target lacks; return the target.

    ``batch`` must already hold one row per key (see ``operators.loads``).
    Stored rows never change.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not path_exists(spark, target_path):
        # A first load: every key is new, so the batch is the table.
        batch.select(*schema.fieldNames()).write.mode("errorifexists").parquet(target_path)
        return read_path(spark, target_path, schema)
    target = read_path(spark, target_path, schema)
    new_rows = batch.join(target.select(*keys), keys, "left_anti")
    new_rows.select(*schema.fieldNames()).write.mode("append").parquet(target_path)
    return read_path(spark, target_path, schema)


def upsert_to_new_version(spark: SparkSession, current: DataFrame | None, batch: DataFrame,
                          key: str | list[str], new_path: str) -> DataFrame:
    """Replace rows of ``current`` by key with ``batch`` and write a new version.

    Rows of ``current`` whose key is not in ``batch`` stay unchanged. The result
    goes to ``new_path``, never to the path ``current`` was read from.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = batch.columns
    merged = batch if current is None else (
        current.join(batch.select(*keys), keys, "left_anti").select(*cols).unionByName(batch))
    merged.write.mode("errorifexists").parquet(new_path)
    return read_path(spark, new_path, batch.schema)


def write_text_lines(spark: SparkSession, lines: DataFrame, path: str,
                     line_col: str = "line", order_col: str = "line_no") -> None:
    """Write ordered text lines as one text file in a new folder.

    The lines form a small, fixed-size report, so they go to a single file.
    A newer report goes to a newer folder; nothing is overwritten.
    """
    (lines.orderBy(order_col).select(F.col(line_col).alias("value"))
     .coalesce(1).write.mode("errorifexists").text(path))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a new folder in the shared folder; read it back.

    This cuts the lineage like a reliable checkpoint, but the plan runs only
    once (an eager ``checkpoint()`` computes it twice unless cached) and the
    stored table keeps column pruning and filter pushdown.
    """
    from casematch.session import new_run_dir
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'stored')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
