"""Declared schemas of the raw inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Request keys that people asked to read or to remove.
KEY_LIST = _s(("entry_id", LongType()), ("service_request_id", StringType()))

# Raw records as the weekly fetch runs read them.
RAW_REQUESTS = _s(("service_request_id", StringType()), ("status", StringType()),
                  ("address", StringType()), ("requested_datetime", StringType()),
                  ("agency_responsible", StringType()), ("service_name", StringType()),
                  ("description", StringType()), ("fetched_at", TimestampType()))
RAW_VIOLATIONS = _s(("cartodb_id", LongType()), ("opa_account_num", StringType()),
                    ("casecreateddate", StringType()), ("violation_code", StringType()),
                    ("fetched_at", TimestampType()))
ADDRESS_LOOKUPS = _s(("lookup_id", LongType()), ("address", StringType()),
                     ("fetched_at", TimestampType()), ("http_status", IntegerType()),
                     ("body", StringType()))
FEED_PAGES = _s(("page_id", LongType()), ("fetch_id", LongType()), ("source", StringType()),
                ("page_offset", LongType()), ("page_limit", IntegerType()),
                ("attempt", IntegerType()), ("fetched_at", TimestampType()),
                ("http_status", IntegerType()), ("body", StringType()))

# Stored tables.
REQUESTS = _s(("service_request_id", StringType()), ("status", StringType()),
              ("address", StringType()), ("requested_datetime", TimestampType()))
VIOLATIONS = _s(("cartodb_id", LongType()), ("opa_account_num", StringType()),
                ("casecreateddate", TimestampType()))
ADDRESS_CACHE = _s(("address", StringType()), ("opa_account_num", StringType()),
                   ("created_at", TimestampType()), ("updated_at", TimestampType()))
VIOLATION_COUNTS = _s(("service_request_id", StringType()), ("opa_account_num", StringType()),
                      ("violation_count", LongType()), ("created_at", TimestampType()),
                      ("updated_at", TimestampType()))
MATCH_COUNTS = _s(("service_request_id", StringType()), ("opa_account_num", StringType()),
                  ("violation_count", LongType()))
COUNTED_REQUESTS = _s(("service_request_id", StringType()), ("opa_account_num", StringType()),
                      ("requested_datetime", TimestampType()), ("violation_count", LongType()))
VIOLATION_SUMS = _s(("opa_account_num", StringType()), ("t", TimestampType()), ("n", LongType()))
OUTCOME_SUMMARY = StructType([
    StructField("total_requests", LongType(), True),
    StructField("matched_requests", LongType(), True),
    StructField("open_requests", LongType(), True),
    StructField("pct_matched", DoubleType(), True),
    StructField("pct_open", DoubleType(), True),
])

RUN_HISTORY = StructType(
    [StructField("run_date", DateType(), True)]
    + [StructField(n, LongType(), True) for n in (
        "requests_read", "violations_read", "new_requests", "new_violations", "new_addresses",
        "total_requests", "counts_written", "matched_requests", "open_requests")]
    + [StructField("pct_matched", DoubleType(), True), StructField("pct_open", DoubleType(), True)])

# Table name -> schema of the raw inputs a job folder holds.
INPUT_SCHEMAS = {
    "service_requests": RAW_REQUESTS,
    "code_violations": RAW_VIOLATIONS,
    "address_lookups": ADDRESS_LOOKUPS,
    "address_cache": ADDRESS_CACHE,
    "counts_snapshot": VIOLATION_COUNTS,
    "feed_pages": FEED_PAGES,
}
