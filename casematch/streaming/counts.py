"""Later-violation counts kept current while requests and violations stream in.

Both raw feeds arrive as one stream of tagged rows. Each micro-batch:

1. loads its new request and violation keys first-wins (as the ingest
   streams do) into batch-partitioned tables;
2. adds those rows to the running counts, where the new violations are added
   to the counts of earlier requests on their parcels.

Violations are never changed after loading and the address cache is held
fixed, so every count stays exact whatever the batch split, and a late request
sees all violations stored before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casematch import schemas
from casematch.operators import enrich, loads, temporal
from casematch.plans import running_counts
from casematch.streaming.batch_tables import read_batches, write_batch
from casematch.streaming.ingest import first_wins_batch, new_keys


def tagged_stream(spark: SparkSession, requests_landing: str, violations_landing: str,
                  max_files_per_trigger: int | None = None, request_glob: str | None = None,
                  violation_glob: str | None = None) -> DataFrame:
    """Both raw feeds as one stream; ``kind`` says which feed a row came from."""
    def one(path, schema, glob, kind):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        if glob:
            r = r.option("pathGlobFilter", glob)
        return r.parquet(path).withColumn("kind", F.lit(kind))
    req = one(requests_landing, schemas.RAW_REQUESTS, request_glob, "request")
    vio = one(violations_landing, schemas.RAW_VIOLATIONS, violation_glob, "violation")
    return req.unionByName(vio, allowMissingColumns=True)


def start_counts(spark: SparkSession, requests_landing: str, violations_landing: str, cache: DataFrame,
                 out_root: str, checkpoint: str, start: datetime = loads.DEFAULT_START,
                 end: datetime = loads.DEFAULT_END, agency: str | None = loads.DEFAULT_AGENCY,
                 bucket_seconds: int = temporal.DEFAULT_BUCKET_SECONDS,
                 max_files_per_trigger: int | None = None, request_glob: str | None = None,
                 violation_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the counting stream; tables go under ``out_root``."""
    req_table, vio_table = f"{out_root}/requests", f"{out_root}/violations"
    cache = cache.select("address", "opa_account_num")

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        s = batch_df.sparkSession
        raw_req = batch_df.where(F.col("kind") == "request").select(*schemas.RAW_REQUESTS.fieldNames())
        raw_vio = batch_df.where(F.col("kind") == "violation").select(*schemas.RAW_VIOLATIONS.fieldNames())
        write_batch(new_keys(s, "requests", first_wins_batch("requests", raw_req, start, end, agency),
                             req_table, batch_id), req_table, batch_id)
        write_batch(new_keys(s, "violations", first_wins_batch("violations", raw_vio, start, end, None),
                             vio_table, batch_id), vio_table, batch_id)

        def new_rows(table: str, schema) -> DataFrame:
            return read_batches(s, table, schema, before=batch_id + 1).where(F.col("batch") == batch_id).drop("batch")

        running_counts.RunningCounts(s, f"{out_root}/state", bucket_seconds=bucket_seconds).add(
            enrich.attach_parcel(new_rows(req_table, schemas.REQUESTS), cache),
            new_rows(vio_table, schemas.VIOLATIONS), step=batch_id)

    w = (tagged_stream(spark, requests_landing, violations_landing, max_files_per_trigger,
                       request_glob, violation_glob)
         .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts table: one row per resolved request."""
    return running_counts.RunningCounts(spark, f"{out_root}/state").read()
