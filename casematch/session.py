"""Session settings and the shared working folder.

Jobs that write tables put them under the folder that the cluster names in
``spark.checkpoint.dir``; the same folder holds streaming checkpoints and the
intermediate tables stored to cut lineage. A session without that setting
gets a fresh folder of its own, which is only meant for single-machine runs
such as tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC session clock (reporting dates are UTC),
# adaptive execution for runtime coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.python.filterPushdown.enabled": "true",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Sizing for a cluster with ``total_cores`` executor cores.

    Start with about four shuffle partitions per core and let adaptive
    execution coalesce them towards 256 MB each; split scans at 256 MB; treat
    a partition five times the median (and over 512 MB) as skewed and split it.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(8, 4 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    }


def build_session(master: str | None = None, app_name: str = "casematch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  total_cores: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``total_cores`` applies ``cluster_conf`` sizing; ``extra`` wins over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if total_cores:
        conf.update(cluster_conf(total_cores))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and streaming state.

    Read from ``spark.checkpoint.dir``; only when the session has none is a
    fresh local folder created and registered, as single-machine runs need.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    own = tempfile.mkdtemp(prefix="casematch-")
    spark.conf.set("spark.checkpoint.dir", own)
    spark.sparkContext.setCheckpointDir(own)
    return own


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/casematch/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def inputs_state_dir(spark: SparkSession, folder: str, job: str) -> str:
    """The folder in which ``job`` keeps its state between runs over the tables in ``folder``.

    It follows the names, sizes and times of the input files, so that tables
    written anew under the same path begin with no state.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    files = sorted(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}" for f in found)
    return f"{shared_dir(spark)}/casematch/state/{job}/{hashlib.sha256('|'.join(files).encode()).hexdigest()[:20]}"


def to_utc(dt: datetime) -> datetime:
    """A timezone-aware UTC datetime; naive input is taken as UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def ts_lit(dt: datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    utc = to_utc(dt)
    micros = int((utc - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on the Python workers, once per session.

    Jobs whose Python code runs inside tasks (HTTP fetches) import this
    package there. Clusters that install it on every node need nothing; other
    sessions get the package as a zip through ``addPyFile``.
    """
    import os
    import zipfile

    pkg = package_dir or os.path.dirname(os.path.abspath(__file__))
    flag = f"casematch.shipped.{os.path.basename(pkg)}"
    if spark.conf.get(flag, "false") == "true":
        return
    out = os.path.join(tempfile.mkdtemp(prefix="casematch-pkg-"), os.path.basename(pkg) + ".zip")
    with zipfile.ZipFile(out, "w") as zf:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(flag, "true")
