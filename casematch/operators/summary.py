"""Outcome summaries and reports over the request, count and cache tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casematch.functions.text import fold_address, format_count, format_share, safe_percent
from casematch.functions.times import utc_month
from casematch.session import to_utc, ts_lit

# Status spellings that count as open; 'OPEN' and ' Open' do not.
OPEN_STATUSES = ("Open", "open")


def is_open(status_col: str = "status"):
    """Status exactly 'Open' or 'open' (null is not open)."""
    return F.coalesce(F.col(status_col).isin(*OPEN_STATUSES), F.lit(False))


def outcome_summary(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: total, matched and open requests with both shares of the total.

    Each input is scanned once by a global aggregate (partial sums per task);
    the matched count enters as a scalar subquery.
    """
    matched = counts.select(F.count_if(F.col("violation_count") > 0)).scalar()
    req = requests.agg(F.count(F.lit(1)).alias("total_requests"),
                       F.count_if(is_open()).alias("open_requests"))
    return (req.withColumn("matched_requests", matched)
            .select(F.col("total_requests").cast("long"), F.col("matched_requests").cast("long"),
                    F.col("open_requests").cast("long"),
                    safe_percent("matched_requests", "total_requests").alias("pct_matched"),
                    safe_percent("open_requests", "total_requests").alias("pct_open")))


def report_lines(summary: DataFrame, as_of: datetime) -> DataFrame:
    """The nine-line text report, one row per line: line_no, line."""
    stamp = to_utc(as_of).strftime("%Y-%m-%d %H:%M:%S")
    lines = [
        F.lit("311 Service Requests Report"),
        F.lit(f"Generated: {stamp}"),
        F.lit("=" * 50),
        F.lit(""),
        F.concat(F.lit("Total Service Requests: "), format_count("total_requests")),
        F.lit(""),
        F.concat(F.lit("Service Requests with Code Violations: "), format_count("matched_requests"),
                 F.lit(" ("), format_share("pct_matched"), F.lit("%)")),
        F.lit(""),
        F.concat(F.lit("Service Requests with Status 'Open': "), format_count("open_requests"),
                 F.lit(" ("), format_share("pct_open"), F.lit("%)")),
    ]
    arr = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), c.alias("line")) for i, c in enumerate(lines)])
    return summary.select(F.inline(arr)).select(F.col("line_no").cast("int"), "line")


def request_outcomes(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """One fact row per request with its parcel, count and flags."""
    c = counts.select("service_request_id", "opa_account_num", "violation_count")
    return (requests.join(c, "service_request_id", "left")
            .select("service_request_id", "requested_datetime", "status", "opa_account_num",
                    "violation_count",
                    F.col("violation_count").isNotNull().alias("resolved"),
                    F.coalesce(F.col("violation_count") > 0, F.lit(False)).alias("matched"),
                    is_open().alias("is_open")))


def outcome_by(requests: DataFrame, counts: DataFrame, group_col, group_name: str,
               with_open: bool = True) -> DataFrame:
    """Outcome counts and shares per group of requests."""
    c = counts.select("service_request_id", "violation_count")
    j = requests.join(c, "service_request_id", "left").withColumn(group_name, group_col)
    aggs = [F.count(F.lit(1)).alias("total_requests"),
            F.count_if(F.coalesce(F.col("violation_count") > 0, F.lit(False))).alias("matched_requests")]
    if with_open:
        aggs.append(F.count_if(is_open()).alias("open_requests"))
    g = j.groupBy(group_name).agg(*aggs)
    cols = [group_name, F.col("total_requests").cast("long"), F.col("matched_requests").cast("long")]
    if with_open:
        cols.append(F.col("open_requests").cast("long"))
    cols.append(safe_percent("matched_requests", "total_requests").alias("pct_matched"))
    if with_open:
        cols.append(safe_percent("open_requests", "total_requests").alias("pct_open"))
    return g.select(*cols)


def outcome_by_month(requests: DataFrame, counts: DataFrame) -> DataFrame:
    return outcome_by(requests, counts, utc_month("requested_datetime"), "request_month")


def outcome_by_service(requests_with_service: DataFrame, counts: DataFrame) -> DataFrame:
    return outcome_by(requests_with_service, counts, F.col("service_name"), "service_name",
                      with_open=False)


def before_after_by_service(requests: DataFrame, around: DataFrame) -> DataFrame:
    """Per service_name: requests with counts in ``around``, the sums before and after, and which side was larger."""
    return (requests.select("service_request_id", "service_name").join(around, "service_request_id")
            .groupBy("service_name").agg(
                F.count(F.lit(1)).alias("requests"), F.sum("before").alias("violations_before"),
                F.sum("after").alias("violations_after"), F.count_if(F.col("after") > F.col("before")).alias("more_after"),
                F.count_if(F.col("before") > F.col("after")).alias("more_before")))


def _fixed_buckets(spark: SparkSession, counted: DataFrame, labels: list[str], label_col: str,
                   value_col: str) -> DataFrame:
    """Left join of a fixed list of bucket labels to counts; missing ones get 0."""
    order = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], f"ord int, {label_col} string")
    return (order.join(counted, label_col, "left")
            .select(label_col, F.coalesce(F.col(value_col), F.lit(0)).cast("long").alias(value_col), "ord")
            .orderBy("ord").drop("ord"))


def day_bucket(days_col, bounds: list[tuple[str, int, int | None]]):
    """Label for a day count from (label, low, high) inclusive bounds; None = open end."""
    expr = None
    for label, low, high in bounds:
        cond = days_col >= low if high is None else days_col.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


LAG_BUCKETS = [("0-6", 0, 6), ("7-29", 7, 29), ("30-89", 30, 89), ("90-179", 90, 179), ("180+", 180, None)]
BACKLOG_BUCKETS = [("0-29", 0, 29), ("30-89", 30, 89), ("90-179", 90, 179), ("180+", 180, None)]


def lag_histogram(spark: SparkSession, first_after: DataFrame) -> DataFrame:
    """Resolved requests by days to their first later violation; 'none' when none."""
    days = F.floor(F.col("lag_seconds") / 86400)
    label = F.when(F.col("lag_seconds").isNull(), F.lit("none")).otherwise(day_bucket(days, LAG_BUCKETS))
    counted = first_after.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("requests"))
    return _fixed_buckets(spark, counted, [b[0] for b in LAG_BUCKETS] + ["none"], "bucket", "requests")


def open_backlog_age(spark: SparkSession, requests: DataFrame, as_of: datetime) -> DataFrame:
    """Open requests by age in days at ``as_of``."""
    days = F.floor((F.unix_seconds(ts_lit(as_of)) - F.unix_seconds("requested_datetime")) / 86400)
    counted = (requests.where(is_open())
               .groupBy(day_bucket(days, BACKLOG_BUCKETS).alias("bucket"))
               .agg(F.count(F.lit(1)).alias("open_requests")))
    return _fixed_buckets(spark, counted, [b[0] for b in BACKLOG_BUCKETS], "bucket", "open_requests")


def top_n(df: DataFrame, n: int, order_cols: list) -> DataFrame:
    """The first n rows by ``order_cols`` with a 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of at
    most n rows per partition, so no task sorts the whole input.
    """
    top = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)  # at most n rows reach this window
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def parcel_hotspots(violations: DataFrame, n: int = 20) -> DataFrame:
    """Parcels with the most violations (null and '' excluded), top n."""
    p = F.col("opa_account_num")
    counted = (violations.where(p.isNotNull() & (p != ""))
               .groupBy("opa_account_num").agg(F.count(F.lit(1)).alias("violation_count")))
    return top_n(counted, n, [F.col("violation_count").desc(), F.col("opa_account_num").asc()])


def top_parcels_by_requests(counts: DataFrame, n: int = 20) -> DataFrame:
    """Parcels with the most resolved requests and how many of them matched, top n."""
    counted = counts.groupBy("opa_account_num").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("violation_count") > 0).alias("matched_requests"))
    return top_n(counted, n, [F.col("request_count").desc(), F.col("opa_account_num").asc()])


def cache_coverage(spark: SparkSession, requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Requests and distinct addresses by how far enrichment has got."""
    c = cache.select("address", F.col("opa_account_num").alias("cached"), F.lit(True).alias("hit"))
    j = requests.select("address").join(c, "address", "left")
    cls = (F.when(F.col("address").isNull(), F.lit("no_address"))
           .when(F.col("hit").isNull(), F.lit("pending"))
           .when(F.col("cached").isNull() | (F.col("cached") == ""), F.lit("unresolved"))
           .otherwise(F.lit("resolved")))
    counted = j.groupBy(cls.alias("address_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("address").alias("addresses"))
    order = spark.createDataFrame([(i, c) for i, c in enumerate(["resolved", "unresolved", "pending", "no_address"])],
                                  "ord int, address_class string")
    return (order.join(counted, "address_class", "left")
            .select("address_class", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                    F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses"), "ord")
            .orderBy("ord").drop("ord"))


def address_profile(requests: DataFrame, start: datetime, end_inclusive: datetime) -> DataFrame:
    """Requests per distinct address in a closed time range."""
    t = F.col("requested_datetime")
    return (requests.where(F.col("address").isNotNull() & (t >= ts_lit(start)) & (t <= ts_lit(end_inclusive)))
            .groupBy("address").agg(F.count(F.lit(1)).alias("request_count")))


def unresolved_addresses(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Cached request addresses without a usable parcel, with their request counts."""
    p = F.col("opa_account_num")
    bad = cache.where(p.isNull() | (p == "")).select("address", p.alias("cached_parcel"))
    per_address = requests.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count(F.lit(1)).alias("request_count"))
    return bad.join(per_address, "address").select("address", "cached_parcel", "request_count")


def parcels_with_many_addresses(cache: DataFrame) -> DataFrame:
    """Parcels that two or more distinct cached addresses map to.

    The address list of a parcel is built by a partial aggregate of distinct
    texts; a parcel's list is what the report shows, so it is kept whole.
    """
    p = F.col("opa_account_num")
    g = (cache.where(p.isNotNull() & (p != "")).select("opa_account_num", "address").distinct()
         .groupBy("opa_account_num").agg(F.count(F.lit(1)).alias("address_count"),
                                         F.array_sort(F.collect_list("address")).alias("addresses")))
    return g.where(F.col("address_count") >= 2)


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys where stored and fresh counts differ: added, kept or changed."""
    o = old.select("service_request_id", F.col("opa_account_num").alias("old_parcel"),
                   F.col("violation_count").alias("old_count"), F.lit(True).alias("in_old"))
    n = new.select("service_request_id", F.col("opa_account_num").alias("new_parcel"),
                   F.col("violation_count").alias("new_count"), F.lit(True).alias("in_new"))
    j = o.join(n, "service_request_id", "full")
    kind = (F.when(F.col("in_old").isNull(), F.lit("added"))
            .when(F.col("in_new").isNull(), F.lit("kept"))
            .when(~F.col("old_parcel").eqNullSafe(F.col("new_parcel"))
                  | ~F.col("old_count").eqNullSafe(F.col("new_count")), F.lit("changed")))
    return (j.select("service_request_id", kind.alias("change_kind"), "old_parcel", "new_parcel",
                     F.col("old_count").cast("long"), F.col("new_count").cast("long"))
            .where(F.col("change_kind").isNotNull()))


def requests_by_agency_month(filtered_first: DataFrame) -> DataFrame:
    """Kept request keys per agency and UTC month."""
    return (filtered_first.groupBy("agency_responsible", utc_month("requested_datetime").alias("request_month"))
            .agg(F.count(F.lit(1)).alias("requests")))


def violation_code_mix(violations_with_code: DataFrame) -> DataFrame:
    """Violations and distinct usable parcels per violation code."""
    p = F.col("opa_account_num")
    return violations_with_code.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct(F.when(p.isNotNull() & (p != ""), p)).alias("parcels"))


def address_variants(requests: DataFrame) -> DataFrame:
    """Folded address forms reached by two or more distinct raw spellings."""
    per_text = (requests.where(F.col("address").isNotNull())
                .groupBy("address").agg(F.count(F.lit(1)).alias("n")))
    g = (per_text.groupBy(fold_address("address").alias("folded_address"))
         .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("requests")))
    return g.where(F.col("spellings") >= 2).select(
        "folded_address", F.col("spellings").cast("long"), F.col("requests").cast("long"))


def violations_preceded_by_request(earlier: DataFrame) -> DataFrame:
    """Per UTC month of the violation: violations, those with an earlier request, share."""
    g = earlier.groupBy(utc_month("casecreateddate").alias("violation_month")).agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_if(F.col("earlier_requests") > 0).alias("preceded"))
    return g.select("violation_month", F.col("violations").cast("long"), F.col("preceded").cast("long"),
                    safe_percent("preceded", "violations").alias("pct_preceded"))


def repeat_requests(earlier: DataFrame) -> DataFrame:
    """Per UTC month: resolved requests, those repeating an earlier one on the parcel, share."""
    g = earlier.groupBy(utc_month("requested_datetime").alias("request_month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("earlier_requests") > 0).alias("repeats"))
    return g.select("request_month", F.col("requests").cast("long"), F.col("repeats").cast("long"),
                    safe_percent("repeats", "requests").alias("pct_repeats"))
