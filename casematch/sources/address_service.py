"""Live calls to the address service, recorded as call-log rows.

Pending addresses are spread over ``tasks`` partitions; each task opens one
HTTP client and runs at most ``threads_per_task`` calls at once, so the total
concurrency is tasks x threads. Every call yields one row shaped like the
``address_lookups`` log (address, fetched_at, http_status, body); a timeout
or network error yields a row with null status and body, so one bad address
never fails the job. Parsing the bodies is left to the JVM-side expressions
in ``casematch.functions.lookup``.

HTTP calls are side effects: ``resolve_live`` writes each pass's calls to
storage before anything reads them, so retries and later actions never call
the service twice for the same pass, and a restart looks up only addresses
that no stored call or cache row holds yet.
"""

from __future__ import annotations

import itertools
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from casematch import schemas
from casematch.operators import enrich
from casematch.sources.remote import load_fetcher
from casematch.sources.sinks import move_into_place, path_exists
from casematch.sources.tables import read_path

CALLS = StructType([StructField("address", StringType(), True), StructField("fetched_at", TimestampType(), True),
                    StructField("http_status", IntegerType(), True), StructField("body", StringType(), True)])


def _caller(fetcher: str | None, timeout: float, threads: int, options: dict):
    def call_all(batches):
        from concurrent.futures import ThreadPoolExecutor
        from datetime import timezone

        import pandas as pd

        fetch = load_fetcher(fetcher)

        def one(url):
            stamp = datetime.now(timezone.utc)
            try:
                status, body = fetch(url, timeout, options)
                return stamp, int(status), body
            except Exception:  # a failed call is recorded, never raised
                return stamp, None, None

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf["url"].tolist()))
                yield pd.DataFrame({
                    "address": pdf["address"].values,
                    "fetched_at": pd.to_datetime([r[0] for r in results], utc=True),
                    "http_status": pd.array([r[1] for r in results], dtype="Int32"),
                    "body": [r[2] for r in results],
                })
    return call_all


def call_service(pending: DataFrame, prefix: str, tasks: int = 8, threads_per_task: int = 16,
                 timeout: float = 10.0, fetcher: str | None = None, options: dict | None = None) -> DataFrame:
    """One call-log row per pending address (lazy: nothing runs until written)."""
    from casematch.session import ship_package
    ship_package(pending.sparkSession)
    urls = enrich.lookup_urls(pending, prefix).repartition(tasks)
    calls = urls.mapInPandas(_caller(fetcher, timeout, threads_per_task, dict(options or {})), CALLS)
    lookup_id = (F.unix_micros("fetched_at") * F.lit(1000)
                 + F.pmod(F.xxhash64("address"), F.lit(1000))).cast(LongType())
    return calls.select(lookup_id.alias("lookup_id"), "address", "fetched_at", "http_status", "body")


def resolve_live(spark: SparkSession, requests: DataFrame, cache: DataFrame, prefix: str, out_dir: str,
                 as_of: datetime, batch_size: int | None = None,
                 **call_options) -> DataFrame:
    """Look up every pending address in passes of ``batch_size``; return the new cache.

    Pass i writes its calls to a hidden attempt folder and moves it to
    ``out_dir/calls/pass=i`` when finished. Addresses already in
    the cache or in a stored pass are not pending, so a restarted run goes on
    where it stopped. The result is the cache plus one row per called address
    (its latest call's parcel, '' on failure), stamped ``as_of``.
    """
    calls_root = f"{out_dir}/calls"
    log_schema = schemas.ADDRESS_LOOKUPS

    def stored_calls() -> DataFrame:
        if not path_exists(spark, calls_root):
            return spark.createDataFrame([], log_schema)
        return spark.read.schema(log_schema).option("basePath", calls_root).parquet(calls_root)

    for i in itertools.count():
        done = stored_calls().select("address")
        pending = enrich.pending_addresses(requests, cache).join(done, "address", "left_anti")
        if batch_size:
            pending = enrich.pending_batch(pending, batch_size)
        path = f"{calls_root}/pass={i:05d}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            continue
        attempt = f"{calls_root}/_attempts/pass={i:05d}-{uuid.uuid4().hex}"
        call_service(pending, prefix, **call_options).write.parquet(attempt)
        move_into_place(spark, attempt, path)
        if read_path(spark, path, log_schema).limit(1).count() == 0 or not batch_size:
            break
    called = enrich.resolve_from_call_log(stored_calls().select("address").distinct(), stored_calls())
    return enrich.append_outcomes(cache, called, as_of)
