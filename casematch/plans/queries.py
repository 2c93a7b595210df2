"""Named queries: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Queries that store a
table write it under a fresh run folder in the shared folder (see
``casematch.session``) and return what they read back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch import schemas
from casematch.functions.times import parse_event_time
from casematch.operators import enrich, graph, loads, sketches, summary, temporal
from casematch.plans import history, jobs, running_counts
from casematch.plans.inputs import DEFAULT_AS_OF, JobInputs
from casematch.session import inputs_state_dir, new_run_dir
from casematch.sources import pages as page_src
from casematch.sources.paged_table import read_page, store_in_ranges
from casematch.sources.sinks import ensure_table, insert_if_absent, store, upsert_to_new_version, write_text_lines
from casematch.sources.tables import read_path

# Parameters of the named queries.
PROFILE_START = datetime(2025, 1, 1)
PROFILE_END_INCLUSIVE = datetime(2025, 12, 31)
AS_OF_FETCH_CUTOFF = datetime(2025, 7, 1)
FOLLOWUP_DAYS = 30
LATE_ARRIVAL_DAYS = 30
PENDING_BATCH_SIZE = 1000
PAGE_OFFSET = 10000
PAGE_LIMIT = 10000
TOP_N = 20
LOOKUP_URL_PREFIX = "https://address-service.example/search/"


def _in(spark: SparkSession, folder: str, reuse: bool = True) -> JobInputs:
    """Inputs of a query. ``reuse=False`` for queries that use each loaded
    table once, where storing it first would only add a write."""
    return JobInputs(spark, folder, materialize=reuse)


def _written(spark: SparkSession, df: DataFrame, job: str, schema=None) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/table"
    df.write.mode("errorifexists").parquet(path)
    return read_path(spark, path, schema)


# Loads -----------------------------------------------------------------------

def ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """First-wins request table, appended to an (empty) request table."""
    x = _in(spark, folder, reuse=False)
    target = f"{new_run_dir(spark, 'ingest_requests')}/requests"
    return insert_if_absent(spark, x.requests, target, "service_request_id", schemas.REQUESTS)


def ingest_violations(spark: SparkSession, folder: str) -> DataFrame:
    """First-wins violation table, appended to an (empty) violation table."""
    x = _in(spark, folder, reuse=False)
    target = f"{new_run_dir(spark, 'ingest_violations')}/violations"
    return insert_if_absent(spark, x.violations, target, "cartodb_id", schemas.VIOLATIONS)


def upsert_requests_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Last-wins request table, written as a new version."""
    raw = _in(spark, folder).raw_requests
    latest = loads.load_requests(raw, first_wins=False)
    return upsert_to_new_version(spark, None, latest, "service_request_id",
                                 f"{new_run_dir(spark, 'upsert_requests_latest')}/requests")


def upsert_violations_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Last-wins violation table, written as a new version."""
    raw = _in(spark, folder).raw_violations
    latest = loads.load_violations(raw, first_wins=False)
    return upsert_to_new_version(spark, None, latest, "cartodb_id",
                                 f"{new_run_dir(spark, 'upsert_violations_latest')}/violations")


def requests_as_of_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return loads.requests_as_of_fetch(_in(spark, folder).raw_requests, AS_OF_FETCH_CUTOFF)


def request_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each loaded request with the time span in which it held."""
    return _written(spark, loads.request_history(_in(spark, folder).raw_requests), "request_history")


def _listed_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = read_path(spark, f"{folder}/key_list.parquet", schemas.KEY_LIST)
    return keys.where("service_request_id is not null").select("service_request_id").distinct()


def get_requests_by_key(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """Loaded requests whose key is in ``keys`` (one column), by default those of the table ``key_list``."""
    x = _in(spark, folder, reuse=False)
    return loads.get_by_keys(x.requests, "service_request_id", keys or _listed_keys(spark, folder))


def delete_requests_by_key(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """The request table without the keys in ``keys``, by default those of the table ``key_list``."""
    x = _in(spark, folder, reuse=False)
    kept = loads.delete_by_keys(x.requests, "service_request_id", keys or _listed_keys(spark, folder))
    return _written(spark, kept, "delete_requests_by_key", schemas.REQUESTS)


def _page(spark: SparkSession, folder: str, name: str, schema, key: str) -> DataFrame:
    """One page of a loaded table, which is stored in key order once for all pages."""
    directory = store_in_ranges(spark, lambda: getattr(_in(spark, folder, reuse=False), name), key,
                                inputs_state_dir(spark, folder, f"{name}_by_key"))
    return read_page(directory, schema, key, PAGE_OFFSET, PAGE_LIMIT)


def request_page(spark: SparkSession, folder: str) -> DataFrame:
    return _page(spark, folder, "requests", schemas.REQUESTS, "service_request_id")


def violation_page(spark: SparkSession, folder: str) -> DataFrame:
    return _page(spark, folder, "violations", schemas.VIOLATIONS, "cartodb_id")


# Raw pages -------------------------------------------------------------------

def _load_pages(x: JobInputs, source: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The loaded table plus the keys it lacks from all page fetches, the earliest fetch first; and the rows added."""
    key = page_src.SOURCE_KEYS[source]
    fetches = page_src.checked_fetches(x.pages, source)
    rows = page_src.used_rows(page_src.unpack_pages(x.pages, source), fetches)
    stored, schema, time = ((x.requests, schemas.REQUESTS, "requested_datetime") if source == "public_cases_fc"
                            else (x.violations, schemas.VIOLATIONS, "casecreateddate"))
    batch = rows.withColumn(time, parse_event_time(time)).select(
        *schema.fieldNames(), F.struct("first_read", "fetch_id", "page_offset", "pos").alias("_o"))
    table = f"{new_run_dir(x.spark, job)}/table"
    stored.write.parquet(table)
    added = store(loads.pick_per_key(batch, key, "_o").drop("_o").select(*schema.fieldNames())
                  .join(read_path(x.spark, table, schema).select(key), key, "left_anti"), "added")
    added.write.mode("append").parquet(table)
    return read_path(x.spark, table, schema), added


def load_request_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _load_pages(_in(spark, folder, reuse=False), "public_cases_fc", "load_request_pages")[0]


def load_violation_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _load_pages(_in(spark, folder, reuse=False), "violations", "load_violation_pages")[0]


def feed_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    return page_src.feed_page_audit(_in(spark, folder).pages)


# Enrichment ------------------------------------------------------------------

def pending_addresses(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder, reuse=False)
    return enrich.pending_addresses(x.requests, x.cache)


def pending_address_batch(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.pending_batch(pending_addresses(spark, folder), PENDING_BATCH_SIZE)


def lookup_urls(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.lookup_urls(pending_addresses(spark, folder), LOOKUP_URL_PREFIX)


def parse_lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.parse_lookups(_in(spark, folder).lookups)


def enrich_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The address cache after one pass, written as a new version."""
    x = _in(spark, folder, reuse=False)
    return _written(spark, x.enriched_cache, "enrich_addresses", schemas.ADDRESS_CACHE)


def retry_failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return _written(spark, enrich.retry_failed_lookups(x.cache, x.lookups, DEFAULT_AS_OF),
                    "retry_failed_lookups", schemas.ADDRESS_CACHE)


def clean_and_regeocode(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved request addresses repaired through cleaned spellings."""
    x = _in(spark, folder)
    return enrich.regeocode_with_fallbacks(x.requests, x.enriched_cache, x.lookups)


def requests_with_parcel(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).with_parcel


def addresses_to_retry(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder, reuse=False)
    return enrich.addresses_to_retry(enrich.pending_addresses(x.requests, x.cache), x.lookups)


def cache_staleness(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return enrich.cache_staleness(x.cache, x.lookups)


def ambiguous_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.ambiguous_lookups(_in(spark, folder).lookups)


def cache_coverage(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder, reuse=False)
    return summary.cache_coverage(spark, x.requests, x.cache)


def unresolved_addresses(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return summary.unresolved_addresses(x.requests, x.enriched_cache)


def parcels_with_many_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return summary.parcels_with_many_addresses(_in(spark, folder).enriched_cache)


# Matching --------------------------------------------------------------------

def match_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).counts


def materialize_counts(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    merged = jobs.upsert_counts(x.snapshot, x.counts, x.as_of)
    return _written(spark, merged, "materialize_counts", schemas.VIOLATION_COUNTS)


def first_violation_after(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return temporal.first_violation_after(x.with_parcel, x.violations, x.bucket_seconds)


def followup_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests followed by a violation within each number of days."""
    x = _in(spark, folder)
    return temporal.followup_curve(x.with_parcel, x.violations, x.end, x.bucket_seconds)


def followups_within_days(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return temporal.violations_within(x.with_parcel, x.violations, FOLLOWUP_DAYS, x.bucket_seconds)


def prior_violations(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return temporal.prior_violations(x.with_parcel, x.violations, x.bucket_seconds)


def match_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return temporal.match_one_to_one(x.with_parcel, x.violations, x.bucket_seconds)


def violations_preceded_by_request(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loaded violations per month that some resolved request on the parcel preceded."""
    x = _in(spark, folder)
    earlier = temporal.earlier_request_counts(x.with_parcel, x.violations, x.bucket_seconds)
    return summary.violations_preceded_by_request(earlier)


REPEAT_WINDOW_DAYS = 30


def repeat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Share of resolved requests per month that follow another request on the
    same parcel within the previous 30 days (likely repeat complaints)."""
    x = _in(spark, folder)
    earlier = temporal.earlier_requests_within(x.with_parcel, REPEAT_WINDOW_DAYS, x.bucket_seconds)
    return summary.repeat_requests(earlier)


def later_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The violations behind every request's count, one row per pair."""
    x = _in(spark, folder)
    violations = loads.load_violations(x.raw_violations, extra_columns=["violation_code"])
    return temporal.later_violations(x.with_parcel, violations).select(
        "service_request_id", "opa_account_num", "requested_datetime", "cartodb_id", "casecreateddate", "violation_code")


def violations_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Violations in the 30 days before and after requests, per request type."""
    x = _in(spark, folder)
    around = temporal.before_and_after(x.with_parcel, x.violations, FOLLOWUP_DAYS, x.start, x.end, x.bucket_seconds)
    with_service = loads.load_requests(x.raw_requests, extra_columns=["service_name"])
    return summary.before_after_by_service(with_service, around)


def violations_for_parcels(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return temporal.violations_for_parcels(x.violations, x.with_parcel)


# Summaries -------------------------------------------------------------------

def outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary over the loaded requests and the upserted counts table."""
    x = _in(spark, folder)
    return summary.outcome_summary(x.requests, jobs.upsert_counts(x.snapshot, x.counts, x.as_of))


def render_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nine report lines, written as a text file, returned as rows."""
    x = _in(spark, folder)
    lines = summary.report_lines(outcome_summary(spark, folder), x.as_of)
    run = new_run_dir(spark, "render_report")
    lines.write.parquet(f"{run}/lines")
    written = read_path(spark, f"{run}/lines")
    write_text_lines(spark, written, f"{run}/report")
    return written


def _lookup_table(spark: SparkSession, folder: str) -> str:
    """Where all jobs over the tables of a folder store lookups, so that none is made twice."""
    return f"{inputs_state_dir(spark, folder, 'lookups')}/outcomes"


def request_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job. Another call over the same tables finds all lookups stored and makes none."""
    tables = jobs.run_outcome_job(spark, folder, new_run_dir(spark, "request_outcome_report"),
                                  lookup_table=_lookup_table(spark, folder))
    return tables["summary"]


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded by each fetch run and the report figures after it, kept in a table that gains one row per run."""
    x = _in(spark, folder, reuse=False)
    requests = store(history.loaded_with_run(x.raw_requests, loads.load_requests), "requests")
    violations = store(history.loaded_with_run(x.raw_violations, loads.load_violations), "violations")
    found = enrich.look_up_pending(requests, x.cache, lambda a: enrich.resolve_from_call_log(a, x.lookups),
                                   _lookup_table(spark, folder), x.as_of)
    cache = x.cache.unionByName(found)
    runs = history.run_history(x.raw_requests, x.raw_violations, requests, violations, x.cache, cache, x.bucket_seconds)
    table = f"{inputs_state_dir(spark, folder, 'report_history')}/runs"
    ensure_table(spark, table, schemas.RUN_HISTORY)
    return insert_if_absent(spark, runs, table, "run_date", schemas.RUN_HISTORY)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    tables = jobs.run_outcome_job(spark, folder, new_run_dir(spark, "full_refresh"), fresh=True)
    return tables["summary"]


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_outcome_job(spark, folder, new_run_dir(spark, "stage_row_counts"))["row_counts"]


def recount_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The counts table after loading all page fetches on top of the raw feeds.

    The pages' new requests and violations are added to running counts, so
    only requests on the parcels that they touch are counted again.
    """
    x = _in(spark, folder)
    run = new_run_dir(spark, "recount_after_load")
    counts = running_counts.RunningCounts(spark, f"{run}/state", bucket_seconds=x.bucket_seconds)
    counts.add(x.with_parcel, x.violations, step=1)

    _, new_requests = _load_pages(x, "public_cases_fc", "load_request_pages")
    _, new_violations = _load_pages(x, "violations", "load_violation_pages")
    found = enrich.look_up_pending(new_requests, x.enriched_cache, lambda a: enrich.resolve_from_call_log(a, x.lookups),
                                   f"{run}/lookups", x.as_of)
    cache = x.enriched_cache.unionByName(found)
    counts.add(enrich.attach_parcel(new_requests, cache), new_violations, step=2)
    jobs.upsert_counts(x.snapshot, counts.read(), x.as_of).write.parquet(f"{run}/counts")
    return read_path(spark, f"{run}/counts", schemas.VIOLATION_COUNTS)


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return summary.request_outcomes(x.requests, x.counts)


def outcome_by_month(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return summary.outcome_by_month(x.requests, x.counts)


def outcome_by_service(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    with_service = loads.load_requests(x.raw_requests, extra_columns=["service_name"])
    return summary.outcome_by_service(with_service, x.counts)


def lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return summary.lag_histogram(spark, first_violation_after(spark, folder))


def open_backlog_age(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder, reuse=False)
    return summary.open_backlog_age(spark, x.requests, DEFAULT_AS_OF)


def parcel_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return summary.parcel_hotspots(_in(spark, folder, reuse=False).violations, TOP_N)


def top_parcels_by_requests(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_parcels_by_requests(_in(spark, folder).counts, TOP_N)


def address_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summary.address_profile(_in(spark, folder, reuse=False).requests, PROFILE_START, PROFILE_END_INCLUSIVE)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    x = _in(spark, folder)
    return summary.snapshot_changes(x.snapshot, x.counts)


def requests_by_agency_month(spark: SparkSession, folder: str) -> DataFrame:
    raw = _in(spark, folder).raw_requests
    kept = loads.filter_requests(raw, agency=None).select(
        "service_request_id", "agency_responsible", "requested_datetime", "fetched_at")
    first = loads.pick_per_key(kept, "service_request_id", "fetched_at")
    return summary.requests_by_agency_month(first)


def violation_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    raw = _in(spark, folder).raw_violations
    return summary.violation_code_mix(loads.load_violations(raw, extra_columns=["violation_code"]))


def address_variants(spark: SparkSession, folder: str) -> DataFrame:
    return summary.address_variants(_in(spark, folder, reuse=False).requests)


# Raw-feed audits -------------------------------------------------------------


# Sketches and graph ----------------------------------------------------------

def approx_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_addresses(_in(spark, folder, reuse=False).requests)


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_lag_quantiles(first_violation_after(spark, folder))


def approx_hot_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_hot_parcels(_in(spark, folder, reuse=False).violations)


def linked_parcel_groups(spark: SparkSession, folder: str) -> DataFrame:
    return graph.linked_parcel_groups(spark, _in(spark, folder).lookups)
