"""Approximate answers with stated error bounds, built on Spark's sketches.

* distinct addresses per month: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, so a 5% bound holds with a wide
  margin; each task keeps a fixed-size register array per month.
* lag quantiles: Greenwald-Khanna summaries (``percentile_approx``) with
  accuracy 10,000, a rank error of 1/10,000 of n, well inside 1% of n.
* hot parcels: per-parcel counts combined map-side; the threshold is applied
  to exact totals, which also meets the stated count tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casematch.functions.times import utc_month

HLL_RELATIVE_SD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_addresses(requests: DataFrame, rsd: float = HLL_RELATIVE_SD) -> DataFrame:
    """Estimated distinct non-null address texts per UTC month of the request."""
    return (requests.where(F.col("address").isNotNull())
            .groupBy(utc_month("requested_datetime").alias("request_month"))
            .agg(F.approx_count_distinct("address", rsd).cast("long").alias("distinct_addresses")))


def approx_lag_quantiles(first_after: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and estimated median and 90th percentile of days to the first violation."""
    x = (F.col("lag_seconds") / F.lit(86400.0))
    q = F.percentile_approx(x, [0.5, 0.9], accuracy)
    return (first_after.where(F.col("lag_seconds").isNotNull())
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select(F.col("requests").cast("long"), F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def approx_hot_parcels(violations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Parcels holding at least ``min_share`` of all violation rows."""
    p = F.col("opa_account_num")
    total = violations.select(F.count(F.lit(1))).scalar()
    per = (violations.where(p.isNotNull() & (p != ""))
           .groupBy("opa_account_num").agg(F.count(F.lit(1)).alias("approx_count")))
    return (per.where(F.col("approx_count") >= F.lit(min_share) * total)
            .select("opa_account_num", F.col("approx_count").cast("long")))
