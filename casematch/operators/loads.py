"""Keyed loads of raw fetched records into the request and violation tables.

Raw records arrive once per weekly fetch run, so a key can appear many times.
A load keeps one row per key: the first fetched version (first wins, so a
stored row never changes) or the latest one (last wins, so corrections and
status changes apply). Rows equal in key and ``fetched_at`` are identical,
which makes either choice unique.

Per-key selection is an aggregate with ``min_by``/``max_by``, so Spark combines
map-side before the shuffle and a key repeated in many runs never needs a
sort of all its rows in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casematch.functions.times import parse_event_time
from casematch.session import ts_lit

REQUEST_COLUMNS = ["service_request_id", "status", "address", "requested_datetime"]
VIOLATION_COLUMNS = ["cartodb_id", "opa_account_num", "casecreateddate"]

# Default load parameters: calendar 2025 and the inspections agency.
DEFAULT_START = datetime(2025, 1, 1)
DEFAULT_END = datetime(2026, 1, 1)
DEFAULT_AGENCY = "License & Inspections"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(df: DataFrame, key: str | list[str], order: Column | str,
                 first: bool = True) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order``.

    All other columns are carried in a struct through ``min_by``/``max_by``,
    a partial aggregate, so repeated keys are reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    pick = F.min_by if first else F.max_by
    return (df.groupBy(*keys)
            .agg(pick(F.struct(*rest), _as_col(order)).alias("_row"))
            .select(*keys, "_row.*"))


def in_window(ts: Column, start: datetime, end: datetime) -> Column:
    """Half-open time range: start <= ts < end (null is outside)."""
    return (ts >= ts_lit(start)) & (ts < ts_lit(end))


def filter_requests(raw: DataFrame, start: datetime = DEFAULT_START,
                    end: datetime = DEFAULT_END, agency: str | None = DEFAULT_AGENCY) -> DataFrame:
    """Raw request rows in the window and, when given, of exactly that agency.

    The raw time text is replaced by its parsed value; rows without a valid
    time never pass.
    """
    df = raw.withColumn("requested_datetime", parse_event_time("requested_datetime"))
    cond = in_window(F.col("requested_datetime"), start, end)
    if agency is not None:
        cond = cond & (F.col("agency_responsible") == F.lit(agency))
    return df.where(cond)


def filter_violations(raw: DataFrame, start: datetime = DEFAULT_START,
                      end: datetime = DEFAULT_END) -> DataFrame:
    """Raw violation rows whose parsed time lies in the window."""
    df = raw.withColumn("casecreateddate", parse_event_time("casecreateddate"))
    return df.where(in_window(F.col("casecreateddate"), start, end))


def load_requests(raw: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END,
                  agency: str | None = DEFAULT_AGENCY, first_wins: bool = True,
                  extra_columns: list[str] | None = None) -> DataFrame:
    """The request table from raw records: filter, then one row per key."""
    cols = REQUEST_COLUMNS + list(extra_columns or []) + ["fetched_at"]
    kept = filter_requests(raw, start, end, agency).select(*cols)
    one = pick_per_key(kept, "service_request_id", "fetched_at", first=first_wins)
    return one.select(*REQUEST_COLUMNS, *(extra_columns or []))


def load_violations(raw: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END,
                    first_wins: bool = True, extra_columns: list[str] | None = None) -> DataFrame:
    """The violation table from raw records: filter, then one row per key."""
    cols = VIOLATION_COLUMNS + list(extra_columns or []) + ["fetched_at"]
    kept = filter_violations(raw, start, end).select(*cols)
    one = pick_per_key(kept, "cartodb_id", "fetched_at", first=first_wins)
    return one.select(*VIOLATION_COLUMNS, *(extra_columns or []))


def requests_as_of_fetch(raw: DataFrame, cutoff: datetime, **kwargs) -> DataFrame:
    """The first-wins request table as it stood after the runs up to ``cutoff``."""
    return load_requests(raw.where(F.col("fetched_at") <= ts_lit(cutoff)), **kwargs)


def request_history(raw: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END,
                    agency: str | None = DEFAULT_AGENCY) -> DataFrame:
    """Every version of each request with the span of fetch times in which it held.

    Fetches that show the same values in a row form one span; values that come
    back later start a new one. ``valid_to`` is null while a version still
    holds, so the spans open at a time T are the table as fetched up to T.
    """
    versions = (filter_requests(raw, start, end, agency).select(*REQUEST_COLUMNS, "fetched_at")
                .dropDuplicates(["service_request_id", "fetched_at"]))
    by_time = Window.partitionBy("service_request_id").orderBy("fetched_at")
    values = F.struct(*[c for c in REQUEST_COLUMNS if c != "service_request_id"])
    return (versions.withColumn("same", F.lag(values).over(by_time).eqNullSafe(values)).where(~F.col("same"))
            .select(*REQUEST_COLUMNS, F.col("fetched_at").alias("valid_from"),
                    F.lead("fetched_at").over(by_time).alias("valid_to")))


def get_by_keys(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose key is in ``keys`` (a one-column DataFrame; repeats ignored)."""
    return table.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_semi")


def delete_by_keys(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose key is not in ``keys``."""
    return table.join(keys.select(F.col(keys.columns[0]).alias(key)), key, "left_anti")
