"""Temporal matching of requests to later violations on the same parcel.

The basic question: for a request at time t on parcel p, how many violations
on p come strictly later (ties do not count, no upper bound)? Pairing every
request with every later violation is quadratic in a busy parcel, and a
window over a whole parcel puts a hot parcel (a tenth of all violations, or
more) in one task. ``later_event_stats`` answers the question with two small
sweeps instead:

1. Events are reduced to one row per (parcel, second) with a count and the
   smallest id; anchors (request times) to distinct (parcel, second).
2. Coarse level: per (parcel, time bucket) event totals; a window over the
   parcel's buckets, newest first, sums the buckets strictly later than each
   bucket. A parcel has at most (time span / bucket width) buckets.
3. Fine level: within one (parcel, bucket), anchors and event seconds sorted
   newest first (an anchor before an event of the same second) give the
   strictly-later events inside the bucket by a running sum. A group holds at
   most two rows per second of the bucket, whatever the data size.

Both sweeps also carry the earliest later event (time, id), which gives the
first violation after a request. Counts within a horizon, prior counts and
first-in-first-out pairing reuse the same two-level idea over per-second
aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from casematch.session import ts_lit
from casematch.sources.sinks import store

DEFAULT_BUCKET_SECONDS = 86400
PARCEL_HASHES = 1 << 16


def epoch_seconds(df: DataFrame, col: str) -> Column:
    """Seconds since the epoch for a TIMESTAMP or TIMESTAMP_NTZ column.

    A TIMESTAMP_NTZ value is read as a UTC wall-clock time from its fields,
    so the result never depends on the session time zone.
    """
    c = F.col(col)
    if isinstance(df.schema[col].dataType, TimestampNTZType):
        return (F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600
                + F.minute(c) * 60 + F.second(c)).cast("long")
    return F.unix_seconds(c)


def _with_bucket(df: DataFrame, ts_col: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn("b", F.floor(epoch_seconds(df, ts_col) / F.lit(bucket_seconds)).cast("long"))


def _sweep_later(anchors: DataFrame, events: DataFrame, bucket_seconds: int) -> DataFrame:
    """k, t, later_count, later_f for every anchor (k, t), one row each.

    ``events`` has one row per (k, t) with a count n and a value f; the events
    of the key strictly later than the anchor give the sum of n and the smallest f.
    """
    ev = _with_bucket(events, "t", bucket_seconds)
    an = _with_bucket(anchors, "t", bucket_seconds)
    no_f = F.lit(None).cast(events.schema["f"].dataType)

    # Fine level: strictly later events within the same bucket, plus the
    # bucket's own totals from the same (parcel, bucket) partitioning.
    fine = (an.select("k", "b", "t", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("n"), no_f.alias("f"))
            .unionByName(ev.select("k", "b", "t", F.lit(1).alias("kind"), "n", "f")))
    w_fine = (Window.partitionBy("k", "b").orderBy(F.col("t").desc(), F.col("kind").asc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = (Window.partitionBy("k", "b").orderBy(F.col("t").desc(), F.col("kind").asc())
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    swept = fine.select("k", "b", "t", "kind",
                        F.sum("n").over(w_fine).alias("in_n"), F.min("f").over(w_fine).alias("in_f"),
                        F.sum("n").over(w_all).alias("bn"), F.min("f").over(w_all).alias("bf"))
    # Both levels read the sweep; storing it once keeps Spark from running the
    # aggregation and the window twice, and cuts the lineage there.
    swept = store(swept, "sweep")
    within = swept.where(F.col("kind") == 0).select("k", "b", "t", "in_n", "in_f")

    # Coarse level: events in strictly later buckets of the same key. The
    # group-by needs no shuffle: rows are already clustered by (k, b).
    buckets = swept.groupBy("k", "b").agg(F.max("bn").alias("bn"), F.min("bf").alias("bf"))
    w_coarse = (Window.partitionBy("k").orderBy(F.col("b").desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    later_buckets = buckets.select("k", "b",
                                   F.coalesce(F.sum("bn").over(w_coarse), F.lit(0)).alias("out_n"),
                                   F.min("bf").over(w_coarse).alias("out_f"))
    return within.join(later_buckets, ["k", "b"]).select(
        "k", "t", (F.col("in_n") + F.col("out_n")).cast("long").alias("later_count"),
        F.least("in_f", "out_f").alias("later_f"))


def _keyed_times(df: DataFrame, key: str, time: str, *more: Column) -> DataFrame:
    """Columns k, t and ``more`` of the rows with a key and a time."""
    return df.select(F.col(key).alias("k"), F.col(time).alias("t"), *more).where("k is not null and t is not null")


def later_event_stats(anchors: DataFrame, events: DataFrame, key: str = "opa_account_num",
                      anchor_time: str = "t", event_time: str = "t", event_id: str = "id",
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per distinct (key, anchor time): events on the key strictly later.

    Returns ``key, t, later_count, first_time, first_id`` where ``first_*`` is
    the later event with the smallest (time, id), null when there is none.
    Anchors or events with a null key or time take no part.
    """
    ev = (_keyed_times(events, key, event_time, F.col(event_id).alias("id"))
          .groupBy("k", "t").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
          .select("k", "t", "n", F.struct("t", "id").alias("f")))
    swept = _sweep_later(_keyed_times(anchors, key, anchor_time).distinct(), ev, bucket_seconds)
    return swept.select(F.col("k").alias(key), "t", "later_count",
                        F.col("later_f")["t"].alias("first_time"), F.col("later_f")["id"].alias("first_id"))


def matched_since(requests_with_parcel: DataFrame, violations: DataFrame, seen_col: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Resolved requests with ``matched_since``: the smallest ``seen_col`` from which a later violation is loaded.

    Both tables carry ``seen_col``, for example the run that loaded the row. A
    request counts as matched once it and some strictly later violation on its
    parcel are there; null when no such violation exists. One sweep answers
    this for every run at once.
    """
    req = _resolved_requests(requests_with_parcel)
    ev = (_keyed_times(violations, "opa_account_num", "casecreateddate", F.col(seen_col).alias("f"))
          .groupBy("k", "t").agg(F.count(F.lit(1)).alias("n"), F.min("f").alias("f")))
    swept = _sweep_later(_keyed_times(req, "opa_account_num", "requested_datetime").distinct(), ev, bucket_seconds)
    swept = swept.select(F.col("k").alias("opa_account_num"), F.col("t").alias("requested_datetime"), "later_f")
    return (req.join(swept, ["opa_account_num", "requested_datetime"], "left")
            .withColumn("matched_since", F.when(F.col("later_f").isNotNull(), F.greatest(seen_col, "later_f")))
            .drop("later_f"))


def _resolved_requests(requests_with_parcel: DataFrame) -> DataFrame:
    p = F.col("opa_account_num")
    return requests_with_parcel.where(p.isNotNull() & (p != ""))


def _violation_events(violations: DataFrame) -> DataFrame:
    return violations.select("opa_account_num", F.col("casecreateddate").alias("t"),
                             F.col("cartodb_id").alias("id"))


def count_later_violations(requests_with_parcel: DataFrame, violations: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """service_request_id, opa_account_num, violation_count for resolved requests.

    violation_count = violations with exactly the same parcel and a strictly
    later time; 0 when none. Unresolved requests (parcel null or '') get no row.
    """
    req = _resolved_requests(requests_with_parcel).select(
        "service_request_id", "opa_account_num", F.col("requested_datetime").alias("t"))
    stats = later_event_stats(req, _violation_events(violations), bucket_seconds=bucket_seconds)
    return (req.join(stats, ["opa_account_num", "t"], "left")
            .select("service_request_id", "opa_account_num",
                    F.coalesce("later_count", F.lit(0)).cast("long").alias("violation_count")))


def add_later_sums(requests: DataFrame, sums: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Resolved requests with the violations in ``sums`` that are later added to their ``violation_count``.

    ``sums`` holds violations summed per parcel and second (columns t and n); a
    second may have several rows. Those on parcels without a request are left
    out before the sweep.
    """
    req = requests.select("service_request_id", F.col("opa_account_num").alias("k"),
                          F.col("requested_datetime").alias("t"), "violation_count")
    anchors = req.select("k", "t").where("t is not null").distinct()
    events = (sums.select(F.col("opa_account_num").alias("k"), "t", "n", F.lit(0).alias("f"))
              .join(anchors.select("k").distinct(), "k", "left_semi"))
    later = _sweep_later(anchors, events, bucket_seconds)
    return req.join(later, ["k", "t"], "left").select(
        "service_request_id", F.col("k").alias("opa_account_num"), F.col("t").alias("requested_datetime"),
        (F.col("violation_count") + F.coalesce("later_count", F.lit(0))).cast("long").alias("violation_count"))


def _with_first_after(requests_with_parcel: DataFrame, violations: DataFrame, bucket_seconds: int) -> DataFrame:
    """Resolved requests with their time t, first_id, first_time and lag_seconds (null without a later violation)."""
    req = _resolved_requests(requests_with_parcel).select(
        "service_request_id", "opa_account_num", F.col("requested_datetime").alias("t"))
    stats = later_event_stats(req, _violation_events(violations), bucket_seconds=bucket_seconds)
    j = req.join(stats, ["opa_account_num", "t"], "left")
    return j.withColumn("lag_seconds", epoch_seconds(j, "first_time") - epoch_seconds(j, "t"))


def first_violation_after(requests_with_parcel: DataFrame, violations: DataFrame,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The first strictly later violation on the parcel of each resolved request."""
    return _with_first_after(requests_with_parcel, violations, bucket_seconds).select(
        "service_request_id", "opa_account_num", F.col("first_id").alias("first_cartodb_id"),
        F.col("first_time").alias("first_violation_at"), "lag_seconds")


def followup_curve(requests_with_parcel: DataFrame, violations: DataFrame, end: datetime,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Share of requests followed by a violation within each number of days (a Kaplan-Meier estimate).

    A request without a later violation is watched until ``end``, so those filed
    late count only for the days on which they could be seen. One row per day on
    which a violation ended a watch; the windows run over one row per day.
    """
    first = _with_first_after(requests_with_parcel, violations, bucket_seconds)
    watched = F.coalesce("lag_seconds", F.unix_timestamp(ts_lit(end)) - epoch_seconds(first, "t"))
    days = first.groupBy(F.floor(watched / 86400).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("lag_seconds").alias("followed"))
    by_day = Window.partitionBy(F.lit(0)).orderBy("day")
    days = days.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    unseen = F.collect_list(1 - F.col("followed") / F.col("at_risk")).over(by_day)
    return days.where("followed > 0").select(
        "day", "at_risk", "followed", (1 - F.aggregate(unseen, F.lit(1.0), lambda a, x: a * x)).alias("share_followed"))


def violations_within(requests_with_parcel: DataFrame, violations: DataFrame, days: int,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Violations with t < time <= t + days on each resolved request's parcel.

    Computed as later(t) - later(t + days): both are strictly-later counts.
    """
    req = _resolved_requests(requests_with_parcel).select(
        "service_request_id", "opa_account_num", F.col("requested_datetime").alias("t"),
        (F.col("requested_datetime") + F.make_dt_interval(days=F.lit(days))).alias("t_end"))
    anchors = req.select("opa_account_num", "t").unionByName(
        req.select("opa_account_num", F.col("t_end").alias("t")))
    stats = later_event_stats(anchors, _violation_events(violations), bucket_seconds=bucket_seconds)
    s0 = stats.select("opa_account_num", "t", F.col("later_count").alias("n0"))
    s1 = stats.select("opa_account_num", F.col("t").alias("t_end"), F.col("later_count").alias("n1"))
    return (req.join(s0, ["opa_account_num", "t"], "left")
            .join(s1, ["opa_account_num", "t_end"], "left")
            .select("service_request_id", "opa_account_num",
                    (F.coalesce("n0", F.lit(0)) - F.coalesce("n1", F.lit(0))).cast("long")
                    .alias("followups")))


def _busy_parcels(violations: DataFrame, block_rows: int, max_blocks: int) -> DataFrame:
    """Parcels with more than ``block_rows`` violations: their last violation and their number of blocks.

    Violations are first counted by a hash of the parcel, which leaves few rows
    to shuffle; only parcels under a crowded hash are then counted themselves.
    """
    hashed = violations.select("opa_account_num", "casecreateddate",
                               F.pmod(F.xxhash64("opa_account_num"), F.lit(PARCEL_HASHES)).alias("hash"))
    crowded = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows).select("hash")
    return (hashed.join(F.broadcast(crowded), "hash", "left_semi").groupBy("opa_account_num")
            .agg(F.max("casecreateddate").alias("last"), F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
            .select("opa_account_num", "last", F.least(F.ceil(F.col("n") / block_rows), F.lit(max_blocks)).alias("blocks")))


def later_violations(requests_with_parcel: DataFrame, violations: DataFrame,
                     block_rows: int = 10_000, max_blocks: int = 64) -> DataFrame:
    """Every resolved request with each strictly later violation on its parcel.

    A request without one has a single row with null violation columns. A
    parcel with more than ``block_rows`` violations is dealt into blocks of
    about that size, or into ``max_blocks`` larger ones; its requests meet each
    block in a task of its own, so the pairs of a busy parcel never come from
    one task. A request is sent once per block, so the bound on blocks keeps
    what is shuffled in proportion to the input. Other parcels are one block.
    """
    # Stored, because the blocks are counted before the violations are dealt.
    vio = store(violations.where("opa_account_num <> '' and casecreateddate is not null"), "violations")
    busy = store(_busy_parcels(vio, block_rows, max_blocks), "busy_parcels")
    # Only set for busy parcels: a request that some block will match needs no row from the other blocks.
    followed = F.coalesce(F.col("last") > F.col("requested_datetime"), F.lit(False))
    last_block = F.when(followed, F.col("blocks") - 1).otherwise(0)
    req = (_resolved_requests(requests_with_parcel).select("service_request_id", "opa_account_num", "requested_datetime")
           .join(F.broadcast(busy), "opa_account_num", "left").withColumn("followed", followed)
           .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block))).drop("last", "blocks"))
    vio = (vio.join(F.broadcast(busy.select("opa_account_num", "blocks")), "opa_account_num", "left")
           .withColumn("block", F.pmod(F.xxhash64("cartodb_id"), F.coalesce("blocks", F.lit(1)))).drop("blocks")
           .withColumnsRenamed({"opa_account_num": "k", "block": "b"}))
    later = ((F.col("opa_account_num") == F.col("k")) & (F.col("block") == F.col("b"))
             & (F.col("casecreateddate") > F.col("requested_datetime")))
    return (req.join(vio, later, "left").where(F.col("casecreateddate").isNotNull() | ~F.col("followed"))
            .drop("followed", "block", "k", "b"))


def before_and_after(requests_with_parcel: DataFrame, violations: DataFrame, days: int, start: datetime, end: datetime,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Resolved requests with the violations on their parcel in the ``days`` before and after them.

    ``before`` counts [t - days, t), ``after`` (t, t + days]; only requests
    whose two windows lie in [start, end) are returned. All four edges come from
    one sweep: a count of times at or after an edge is one of times later than
    the second before it.
    """
    span = F.make_dt_interval(days=F.lit(days))
    second = F.make_dt_interval(secs=F.lit(1))
    t = F.col("requested_datetime")
    req = _resolved_requests(requests_with_parcel).where((t - span >= ts_lit(start)) & (t + span < ts_lit(end)))
    edges = F.array(*[F.struct(edge.alias("t"), F.lit(before).alias("before"), F.lit(after).alias("after"))
                      for edge, before, after in ((t - span - second, 1, 0), (t - second, -1, 0), (t, 0, 1), (t + span, 0, -1))])
    asked = req.select("service_request_id", "opa_account_num", F.inline(edges))
    later = later_event_stats(asked, _violation_events(violations), bucket_seconds=bucket_seconds)
    count = F.coalesce("later_count", F.lit(0))
    return (asked.join(later, ["opa_account_num", "t"], "left").groupBy("service_request_id")
            .agg(F.sum(count * F.col("before")).alias("before"), F.sum(count * F.col("after")).alias("after")))


def prior_violations(requests_with_parcel: DataFrame, violations: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Violations at or before each resolved request's time on its parcel.

    Equal to the parcel's violations with a time minus the strictly later
    ones; a request without a time has none before it.
    """
    ev = _violation_events(violations).where(F.col("t").isNotNull() & F.col("opa_account_num").isNotNull())
    totals = ev.groupBy("opa_account_num").agg(F.count(F.lit(1)).alias("total"))
    req = _resolved_requests(requests_with_parcel).select(
        "service_request_id", "opa_account_num", F.col("requested_datetime").alias("t"))
    stats = later_event_stats(req, ev.select("opa_account_num", "t", "id"), bucket_seconds=bucket_seconds)
    prior = F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(F.col("later_count"), F.lit(0))
    return (req.join(stats, ["opa_account_num", "t"], "left")
            .join(totals, "opa_account_num", "left")
            .select("service_request_id", "opa_account_num",
                    F.when(F.col("t").isNull(), F.lit(0)).otherwise(prior).cast("long").alias("prior_count")))


def match_one_to_one(requests_with_parcel: DataFrame, violations: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """First-in-first-out pairing of violations with earlier requests per parcel.

    Violations in (time, id) order each take the earliest unmatched request on
    the parcel that is strictly earlier. With R_i requests strictly before
    violation i, the matches after i violations are
    m_i = i + min(0, M_i) with M_i = min_{j<=i}(R_j - j); violation i is
    matched when m_i grows, that is when R_i - i >= min(0, M_(i-1)), and its
    partner is the request ranked m_i by (time, id).

    Everything is assembled from per-second aggregates. For the j-th
    violation (by id) of second s: R_i = R_<s (requests at earlier seconds),
    i = V_<s + j, so R_i - i = c(s) - j with c(s) = R_<s - V_<s, and
    M_i = min(P(s), c(s) - j) where P(s) is the minimum of R - V - nv over
    earlier seconds with violations. Prefix sums and minima over seconds come
    from a window over the parcel's buckets plus a window over the distinct
    seconds of one bucket, so no window partition holds more than one row per
    second of a bucket; single rows are only ranked within their second.
    """
    req = _resolved_requests(requests_with_parcel).select(
        F.col("opa_account_num").alias("k"), F.col("requested_datetime").alias("t"),
        F.col("service_request_id").alias("rid")).where(F.col("t").isNotNull())
    vio = violations.select(F.col("opa_account_num").alias("k"), F.col("casecreateddate").alias("t"),
                            F.col("cartodb_id").alias("vid")).where(
        F.col("k").isNotNull() & (F.col("k") != "") & F.col("t").isNotNull())

    zero = F.lit(0).cast("long")
    per_sec = (vio.groupBy("k", "t").agg(F.count(F.lit(1)).alias("nv"), zero.alias("nr"))
               .unionByName(req.groupBy("k", "t").agg(zero.alias("nv"), F.count(F.lit(1)).alias("nr")))
               .groupBy("k", "t").agg(F.sum("nv").alias("nv"), F.sum("nr").alias("nr")))
    per_sec = _with_bucket(per_sec, "t", bucket_seconds)

    # Within a bucket: sums over strictly earlier seconds, and the local
    # minimum of R - V - nv over earlier seconds with violations.
    w_loc = (Window.partitionBy("k", "b").orderBy("t")
             .rowsBetween(Window.unboundedPreceding, -1))
    sec = per_sec.select("k", "b", "t", "nv", "nr",
                         F.coalesce(F.sum("nv").over(w_loc), zero).alias("v_loc"),
                         F.coalesce(F.sum("nr").over(w_loc), zero).alias("r_loc"))
    sec = sec.withColumn("dl", F.when(F.col("nv") > 0, F.col("r_loc") - F.col("v_loc") - F.col("nv")))
    sec = sec.withColumn("pm_loc", F.min("dl").over(w_loc))

    # Across buckets: totals and the minimum of R - V - nv before each bucket.
    per_bucket = sec.groupBy("k", "b").agg(F.sum("nv").alias("nvb"), F.sum("nr").alias("nrb"),
                                           F.min(F.col("dl")).alias("dmin"))
    w_before = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    pb = per_bucket.select("k", "b", "dmin",
                           F.coalesce(F.sum("nvb").over(w_before), zero).alias("vb"),
                           F.coalesce(F.sum("nrb").over(w_before), zero).alias("rb"))
    pb = pb.withColumn("off", F.col("rb") - F.col("vb"))
    pb = pb.withColumn("pb", F.min(F.col("off") + F.col("dmin")).over(w_before))

    seconds = (sec.join(pb.select("k", "b", "vb", "rb", "off", "pb"), ["k", "b"])
               .select("k", "t",
                       (F.col("vb") + F.col("v_loc")).alias("v_lt"),
                       (F.col("rb") + F.col("r_loc")).alias("r_lt"),
                       F.least(F.col("pb"), F.col("off") + F.col("pm_loc")).alias("p")))
    seconds = seconds.withColumn("c", F.col("r_lt") - F.col("v_lt"))
    # Violations and requests both join the per-second table; store it once.
    seconds = store(seconds, "seconds")

    j = F.row_number().over(Window.partitionBy("k", "t").orderBy("vid"))
    v = vio.withColumn("j", j).join(seconds, ["k", "t"])
    x = F.col("c") - F.col("j")
    m_incl = F.least(F.col("p"), x)
    m_prev = F.when(F.col("j") == 1, F.col("p")).otherwise(F.least(F.col("p"), F.col("c") - F.col("j") + 1))
    matched = x >= F.least(F.lit(0), F.coalesce(m_prev, F.lit(0)))
    pairs_v = v.where(matched).select("k", "vid", (F.col("v_lt") + F.col("j") + F.least(F.lit(0), m_incl))
                                      .alias("rank"))

    jr = F.row_number().over(Window.partitionBy("k", "t").orderBy("rid"))
    r = (req.withColumn("jr", jr).join(seconds.select("k", "t", "r_lt"), ["k", "t"])
         .select("k", "rid", (F.col("r_lt") + F.col("jr")).alias("rank")))
    return (pairs_v.join(r, ["k", "rank"])
            .select(F.col("rid").alias("service_request_id"), F.col("vid").alias("cartodb_id"),
                    F.col("k").alias("opa_account_num")))


def earlier_request_counts(requests_with_parcel: DataFrame, violations: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per violation with a time: resolved requests on its parcel strictly before it (none without a parcel).

    The same sweep as ``later_event_stats`` on mirrored time (t -> -t), where
    strictly earlier becomes strictly later.
    """
    def mirrored(df: DataFrame, col: str) -> Column:
        return F.timestamp_seconds(-epoch_seconds(df, col))

    req = _resolved_requests(requests_with_parcel)
    events = req.select("opa_account_num", mirrored(req, "requested_datetime").alias("t"),
                        F.lit(0).cast("long").alias("id"))
    vio = violations.where(F.col("casecreateddate").isNotNull())
    anchors = vio.select("cartodb_id", "opa_account_num", "casecreateddate",
                         mirrored(vio, "casecreateddate").alias("t"))
    stats = later_event_stats(anchors.where(F.col("opa_account_num").isNotNull()), events,
                              bucket_seconds=bucket_seconds)
    return (anchors.join(stats, ["opa_account_num", "t"], "left")
            .select("cartodb_id", "opa_account_num", "casecreateddate",
                    F.coalesce("later_count", F.lit(0)).cast("long").alias("earlier_requests")))


def earlier_requests_within(requests_with_parcel: DataFrame, days: int,
                            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per resolved request: other requests on its parcel in [t - days, t).

    Strictly earlier requests at most ``days`` before, from the sweep on
    mirrored time: earlier(t) - earlier(t - days), where earlier(x) counts
    requests strictly before x. Requests at the same second do not count.
    """
    def mirrored(df: DataFrame, col: str) -> Column:
        return F.timestamp_seconds(-epoch_seconds(df, col))

    req = _resolved_requests(requests_with_parcel).where(F.col("requested_datetime").isNotNull())
    req = req.select("service_request_id", "opa_account_num", "requested_datetime",
                     mirrored(req, "requested_datetime").alias("t"))
    req = req.withColumn("t_start", F.col("t") + F.make_dt_interval(days=F.lit(days)))
    events = req.select("opa_account_num", "t", F.lit(0).cast("long").alias("id"))
    anchors = req.select("opa_account_num", "t").unionByName(
        req.select("opa_account_num", F.col("t_start").alias("t")))
    stats = later_event_stats(anchors, events, bucket_seconds=bucket_seconds)
    s0 = stats.select("opa_account_num", "t", F.col("later_count").alias("n0"))
    s1 = stats.select("opa_account_num", F.col("t").alias("t_start"), F.col("later_count").alias("n1"))
    # n0: requests before t; n1: requests before t - days. A request exactly
    # ``days`` before is not before t - days, so it stays counted.
    return (req.join(s0, ["opa_account_num", "t"], "left")
            .join(s1, ["opa_account_num", "t_start"], "left")
            .select("service_request_id", "opa_account_num", "requested_datetime",
                    (F.coalesce("n0", F.lit(0)) - F.coalesce("n1", F.lit(0))).cast("long")
                    .alias("earlier_requests")))


def violations_for_parcels(violations: DataFrame, requests_with_parcel: DataFrame) -> DataFrame:
    """Violations whose parcel some resolved request points to (a semi join)."""
    parcels = _resolved_requests(requests_with_parcel).select("opa_account_num").distinct()
    return violations.join(parcels, "opa_account_num", "left_semi").select(
        "cartodb_id", "opa_account_num", "casecreateddate")
