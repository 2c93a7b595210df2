"""Address enrichment: which addresses still need a parcel, and what the
address service answered for them.

The cache maps exact address text to a parcel. A cached address is never
looked up again, whatever it holds (``''`` and null included). New answers
come from the call log of the address service (``address_lookups``): for an
address, the call with the largest ``(fetched_at, lookup_id)`` is its answer.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casematch import schemas
from casematch.functions.lookup import candidate_parcels, parsed_lookup
from casematch.functions.text import fold_address, strip_remark, strip_unit
from casematch.functions.urls import lookup_url
from casematch.session import ts_lit
from casematch.sources.sinks import ensure_table, store
from casematch.sources.tables import read_path


def is_resolved(parcel_col: str = "opa_account_num"):
    """A parcel that can be matched: neither null nor ''."""
    c = F.col(parcel_col)
    return c.isNotNull() & (c != "")


def pending_addresses(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct non-null request addresses with no cache row of equal text."""
    return (requests.select("address").where(F.col("address").isNotNull()).distinct()
            .join(cache.select("address"), "address", "left_anti"))


def pending_batch(pending: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest pending addresses in code-point order: one pass's budget."""
    return pending.orderBy("address").limit(n)


def lookup_urls(pending: DataFrame, prefix: str) -> DataFrame:
    """address, url: the service URL for each pending address."""
    return pending.select("address", lookup_url(prefix, "address").alias("url"))


def parse_lookups(lookups: DataFrame) -> DataFrame:
    """lookup_id, address, opa_account_num, lookup_status for every call."""
    p = parsed_lookup("http_status", "body")
    return lookups.select("lookup_id", "address", p["opa_account_num"].alias("opa_account_num"),
                          p["lookup_status"].alias("lookup_status"))


def latest_calls(lookups: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """One row per address: its latest call by (fetched_at, lookup_id), plus call count."""
    rest = ["lookup_id", "fetched_at", "http_status", "body"] + list(extra_cols or [])
    return (lookups.groupBy("address")
            .agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "lookup_id")).alias("_c"),
                 F.count(F.lit(1)).alias("calls"))
            .select("address", "calls", "_c.*"))


def resolve_from_call_log(addresses: DataFrame, lookups: DataFrame) -> DataFrame:
    """address, opa_account_num, lookup_status for each address.

    Only calls of the given addresses are read (a semi join before the
    per-address reduction). An address never called yields ('', 'error').
    """
    calls = lookups.join(addresses.select("address"), "address", "left_semi")
    answers = latest_calls(calls)
    p = parsed_lookup("http_status", "body")
    parsed = answers.select("address", p["opa_account_num"].alias("opa_account_num"),
                            p["lookup_status"].alias("lookup_status"))
    return (addresses.select("address").join(parsed, "address", "left")
            .select("address",
                    F.when(F.col("lookup_status").isNull(), F.lit(""))
                    .otherwise(F.col("opa_account_num")).alias("opa_account_num"),
                    F.coalesce("lookup_status", F.lit("error")).alias("lookup_status")))


def stamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add created_at = updated_at = as_of."""
    t = ts_lit(as_of)
    return df.withColumn("created_at", t).withColumn("updated_at", t)


def append_outcomes(cache: DataFrame, resolved: DataFrame, as_of: datetime) -> DataFrame:
    """The cache plus one stamped row per newly resolved address."""
    new_rows = stamp(resolved.select("address", "opa_account_num"), as_of)
    return cache.select("address", "opa_account_num", "created_at", "updated_at").unionByName(new_rows)


def enrich_cache(requests: DataFrame, cache: DataFrame, lookups: DataFrame,
                 as_of: datetime) -> DataFrame:
    """The cache after one enrichment pass over every pending address."""
    pending = pending_addresses(requests, cache)
    return append_outcomes(cache, resolve_from_call_log(pending, lookups), as_of)


def look_up_pending(requests: DataFrame, cache: DataFrame, resolve: Callable[[DataFrame], DataFrame],
                    outcomes_path: str, as_of: datetime, range_rows: int = 1_000_000) -> DataFrame:
    """Resolve every pending address and append the outcomes to the table at ``outcomes_path``; return that table.

    Pending addresses are those that neither ``cache`` nor the outcomes table
    holds. They are dealt by hash into ranges of about ``range_rows`` addresses,
    each one Spark job whose outcomes are stored when it ends. A pass that
    stops is resumed by calling it again: stored ranges are no longer pending,
    so only the others are looked up. ``resolve`` takes addresses and returns
    address, opa_account_num for each.
    """
    spark = requests.sparkSession
    stored = ensure_table(spark, outcomes_path, schemas.ADDRESS_CACHE)
    pending = store(pending_addresses(requests, cache.select("address").unionByName(stored.select("address"))), "pending")
    ranges = -(-pending.count() // range_rows)
    for i in range(ranges):
        part = pending.where(F.pmod(F.xxhash64("address"), F.lit(ranges)) == i)
        outcomes = stamp(resolve(part).select("address", "opa_account_num"), as_of)
        outcomes.write.mode("append").parquet(outcomes_path)
    return read_path(spark, outcomes_path, schemas.ADDRESS_CACHE)


def attach_parcel(requests: DataFrame, cache: DataFrame, *more: str) -> DataFrame:
    """Requests joined to the cache on exact address text (null never joins), with the columns ``more``."""
    return (requests.join(cache.select("address", "opa_account_num"), "address", "inner")
            .select("service_request_id", "address", "requested_datetime", "opa_account_num", *more))


def retry_failed_lookups(cache: DataFrame, lookups: DataFrame, as_of: datetime) -> DataFrame:
    """Cache rows holding '' take a newer ok answer from the call log.

    A newer call is one fetched after the row's ``updated_at``; the latest of
    those decides, and only an ``ok`` outcome replaces the row.
    """
    failed = cache.where(F.col("opa_account_num") == "").select("address", "updated_at")
    newer = (lookups.join(failed, "address")
             .where(F.col("fetched_at") > F.col("updated_at"))
             .drop("updated_at"))
    latest = latest_calls(newer)
    p = parsed_lookup("http_status", "body")
    fixed = (latest.select("address", p.alias("p"))
             .where(F.col("p.lookup_status") == "ok")
             .select("address", F.col("p.opa_account_num").alias("opa_account_num")))
    return (cache.join(fixed.select("address"), "address", "left_anti")
            .select("address", "opa_account_num", "created_at", "updated_at")
            .unionByName(stamp(fixed, as_of)))


def cache_staleness(cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """Cached addresses whose latest ok answer names another parcel."""
    latest = latest_calls(lookups.join(cache.select("address"), "address", "left_semi"))
    p = parsed_lookup("http_status", "body")
    current = latest.select("address", "fetched_at", p.alias("p")).where(F.col("p.lookup_status") == "ok")
    return (cache.join(current, "address")
            .where(~F.col("opa_account_num").eqNullSafe(F.col("p.opa_account_num")))
            .select("address", F.col("opa_account_num").alias("cached_parcel"),
                    F.col("p.opa_account_num").alias("current_parcel"),
                    F.col("updated_at").alias("cached_at"),
                    F.col("fetched_at").alias("checked_at")))


def addresses_to_retry(pending: DataFrame, lookups: DataFrame) -> DataFrame:
    """Pending addresses never called, or whose latest call ended in error."""
    latest = latest_calls(lookups.join(pending, "address", "left_semi"))
    p = parsed_lookup("http_status", "body")
    status = latest.select("address", "calls", F.col("fetched_at").alias("last_called_at"),
                           p["lookup_status"].alias("lookup_status"))
    joined = pending.join(status, "address", "left")
    return (joined.where(F.col("lookup_status").isNull() | (F.col("lookup_status") == "error"))
            .select("address",
                    F.when(F.col("lookup_status").isNull(), F.lit("never_called"))
                    .otherwise(F.lit("error")).alias("reason"),
                    F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
                    "last_called_at"))


def ambiguous_lookups(lookups: DataFrame) -> DataFrame:
    """200 answers whose candidates hold two or more distinct parcels."""
    p = parsed_lookup("http_status", "body")
    with_c = lookups.select("lookup_id", "address",
                            candidate_parcels("http_status", "body").alias("candidates"),
                            p["opa_account_num"].alias("chosen"))
    return with_c.where(F.size(F.array_distinct("candidates")) >= 2)


# Fallback spellings tried, in order, for an address that does not resolve as typed.
FALLBACK_RULES = ("folded", "no_unit")


def known_answers(cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """address -> usable parcel from the cache, else from the latest ok call."""
    p = F.col("opa_account_num")
    cached = cache.where(p.isNotNull() & (p != "")).select("address", "opa_account_num", F.lit(0).alias("pref"))
    latest = latest_calls(lookups)
    q = parsed_lookup("http_status", "body")
    called = (latest.select("address", q.alias("q")).where(F.col("q.lookup_status") == "ok")
              .select("address", F.col("q.opa_account_num").alias("opa_account_num"), F.lit(1).alias("pref")))
    return (cached.unionByName(called).groupBy("address")
            .agg(F.min_by("opa_account_num", "pref").alias("opa_account_num")))


def regeocode_with_fallbacks(requests: DataFrame, cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """Addresses that resolve only through a cleaned spelling, with the parcel found.

    An address that has no usable parcel as typed is cleaned: a trailing
    remark is dropped and case, no-break spaces and white space are folded
    ('folded'); if that spelling is unknown too, a trailing unit suffix is
    dropped as well ('no_unit'). The first spelling that the cache or the
    call log resolves wins. ``requests`` counts the loaded requests that the
    repair adds to the resolved share.
    """
    answers = known_answers(cache, lookups)
    per_address = (requests.where(F.col("address").isNotNull())
                   .groupBy("address").agg(F.count(F.lit(1)).alias("requests")))
    unresolved = per_address.join(answers.select("address"), "address", "left_anti")
    folded = fold_address(strip_remark("address"))
    spellings = F.array(F.struct(F.lit(1).alias("rank"), F.lit(FALLBACK_RULES[0]).alias("rule"),
                                 folded.alias("cleaned_address")),
                        F.struct(F.lit(2).alias("rank"), F.lit(FALLBACK_RULES[1]).alias("rule"),
                                 strip_unit(folded).alias("cleaned_address")))
    tries = unresolved.select("address", "requests", F.inline(spellings)).where(
        F.col("cleaned_address") != F.col("address"))
    hits = tries.join(answers.withColumnRenamed("address", "cleaned_address"), "cleaned_address")
    best = hits.groupBy("address", "requests").agg(
        F.min_by(F.struct("cleaned_address", "opa_account_num", "rule"), "rank").alias("h"))
    return best.select("address", "h.cleaned_address", "h.opa_account_num", "h.rule",
                       F.col("requests").cast("long"))
