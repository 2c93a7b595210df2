"""Requests per filing day from the raw stream, with a seven-day watermark.

Rows whose event time is not a valid time are ignored. When a batch arrives,
the watermark is the largest valid event time of all earlier batches minus
the delay; rows strictly older than that are late and dropped. A key counts
once, at its first arrival that is not dropped.

Spark's own ``withWatermark`` filters late rows against the watermark of the
batch before the previous one (its late-event watermark trails the eviction
watermark by one batch), which would keep rows this rule drops. So the
stream carries the rule in two small state tables written per micro-batch
next to the query checkpoint:

* ``max_event``: the largest valid event time of each batch;
* ``counted``: each counted key with its filing day.

Batch N reads only the state of batches before N and overwrites its own
``batch=N`` folders, so a restarted batch gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from casematch import schemas
from casematch.functions.times import parse_event_time, utc_date
from casematch.streaming.batch_tables import read_batches, write_batch
from casematch.streaming.ingest import read_landing

MAX_EVENT = StructType([StructField("max_event", TimestampType(), True)])
COUNTED = StructType([StructField("service_request_id", StringType(), True),
                      StructField("request_day", DateType(), True)])


def count_batch(spark: SparkSession, raw_batch: DataFrame, state: str, batch_id: int,
                delay_seconds: int) -> None:
    """Apply one batch: drop late rows, count new keys, record the batch maximum."""
    rows = (raw_batch.select("service_request_id", parse_event_time("requested_datetime").alias("t"))
            .where(F.col("t").isNotNull()))
    prior_max = read_batches(spark, f"{state}/max_event", MAX_EVENT, before=batch_id).select(
        F.max("max_event")).scalar()
    wm = F.timestamp_seconds(F.unix_seconds(prior_max) - F.lit(delay_seconds))
    on_time = rows.where(prior_max.isNull() | (F.col("t") >= wm))
    first = on_time.groupBy("service_request_id").agg(F.min("t").alias("t"))
    seen = read_batches(spark, f"{state}/counted", COUNTED, before=batch_id).select("service_request_id")
    new = first.join(seen, "service_request_id", "left_anti").select(
        "service_request_id", utc_date("t").alias("request_day"))
    write_batch(new, f"{state}/counted", batch_id)
    write_batch(rows.agg(F.max("t").alias("max_event")), f"{state}/max_event", batch_id)


def start_daily_requests(spark: SparkSession, landing: str, state: str, checkpoint: str,
                         delay_seconds: int = 7 * 86400, max_files_per_trigger: int | None = 1,
                         path_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start counting; each landed file (one per fetch day) is one batch by default."""
    def apply(batch_df: DataFrame, batch_id: int) -> None:
        count_batch(batch_df.sparkSession, batch_df, state, batch_id, delay_seconds)

    stream = read_landing(spark, landing, schemas.RAW_REQUESTS, max_files_per_trigger, path_glob)
    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_daily_requests(spark: SparkSession, state: str) -> DataFrame:
    """Counted keys per filing day so far."""
    return (read_batches(spark, f"{state}/counted", COUNTED).groupBy("request_day")
            .agg(F.count(F.lit(1)).cast("long").alias("requests")))
