"""Cheap estimates for dashboards refreshed often: distinct counts by sketch, quantiles by summary.

Sketches (HyperLogLog++ and theta for distinct counts, Greenwald-Khanna summaries for quantiles) are merged
map-side, so each group ships a fixed-size summary instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagescope.functions import month_label
from usagescope.sources.conform import unique_logins
from usagescope.sources.tables import APP_FEATURES

# Relative standard deviation of the distinct-count sketch; 5% allowed error is five deviations.
SKETCH_RSD = 0.01
# A theta sketch keeps 2^14 hashes: exact up to there, within about 2% (two deviations) beyond.
THETA_BITS = 14
# Rank accuracy of the quantile summaries: error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_users(logins: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct customers per month with one sketch per month (typed logins)."""
    return logins.groupBy(month_label("login_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_users")
    )


def approx_feature_reach(uses: DataFrame, bits: int = THETA_BITS) -> DataFrame:
    """Estimated distinct users per month and feature, from one sketch per group in one scan.

    Groups with up to 2^bits users are counted exactly, larger ones within the sketch's error.
    """
    users = F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", bits))
    return uses.groupBy(month_label("usage_date").alias("month"), "feature_name").agg(users.alias("users"))


def summarise_feature_reach(uses: DataFrame, features: list[str] = APP_FEATURES, bits: int = THETA_BITS) -> DataFrame:
    """One sketch of the customers of each feature and month, to be stored for `reach_of_any_period` (typed uses)."""
    known = uses.where(F.col("usage_date").isNotNull() & F.col("customer_id").isNotNull() & F.col("feature_name").isin(features))
    return known.groupBy(month_label("usage_date").alias("month"), "feature_name").agg(F.theta_sketch_agg("customer_id", bits).alias("users"))


def reach_of_any_period(summaries: DataFrame, features: list[str] = APP_FEATURES, bits: int = THETA_BITS) -> DataFrame:
    """Estimated customers whom either, and whom both, of two features reached, for every run of months and every pair.

    `summaries` come from `summarise_feature_reach`; the uses are not read again. A feature is paired with itself
    too. Someone who used one feature in one month and the other in another counts for both.
    """
    months = summaries.select(F.array_sort(F.collect_set("month"))).scalar()
    month, one = F.col("month"), F.col("feature_name")
    periods = (
        summaries.withColumn("months", months)
        .withColumn("from_month", F.explode(F.filter("months", lambda m: m <= month)))
        .withColumn("to_month", F.explode(F.filter("months", lambda m: m >= month)))
        .groupBy("from_month", "to_month", "feature_name")
        .agg(F.theta_union_agg("users", bits).alias("users"))
    )
    paired = periods.withColumn("other", F.explode(F.array(*map(F.lit, features)))).groupBy(
        "from_month", "to_month", F.least(one, "other").alias("feature_a"), F.greatest(one, "other").alias("feature_b")
    )
    # A pair of which only one feature was used has a single sketch, which is no overlap.
    both_used = (F.col("feature_a") == F.col("feature_b")) | (F.count(F.lit(1)) == 2)
    return paired.agg(
        F.theta_sketch_estimate(F.theta_union_agg("users", bits)).cast("double").alias("any_users"),
        F.when(both_used, F.theta_sketch_estimate(F.theta_intersection_agg("users"))).otherwise(0).cast("double").alias("both_users"),
    )


def approx_session_quantiles(logins: DataFrame, customers: DataFrame, by: str = "province") -> DataFrame:
    """Approximate p50, p90 and p99 session minutes per segment of known customers."""
    timed = unique_logins(logins).where(F.col("session_minutes").isNotNull()).select("customer_id", "session_minutes")
    joined = timed.join(customers.select("customer_id", by), "customer_id")
    q = F.percentile_approx("session_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return joined.groupBy(by).agg(q.alias("_q")).select(
        by, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_amount_percentiles(transactions: DataFrame, customers: DataFrame, by: str = "account_type") -> DataFrame:
    """Approximate p25, p50, p75 and p95 of exact transaction amounts per segment of known customers."""
    priced = transactions.where(F.col("amount").isNotNull()).select("customer_id", "amount")
    joined = priced.join(customers.select("customer_id", by), "customer_id")
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    return joined.groupBy(by).agg(q.alias("_q")).select(
        by,
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
    )
