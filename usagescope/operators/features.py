"""Which features customers use, how soon after signup, and in what order.

Feature names are compared exactly as stored: case, inner and trailing spaces all matter, and a null
name is a value of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagescope.functions import half_up, month_label
from usagescope.operators.sequences import DEFAULT_SPAN, HOT_ROWS, ordered_runs
from usagescope.sources.conform import unique_uses
from usagescope.sources.tables import APP_FEATURES


def feature_popularity(uses: DataFrame) -> DataFrame:
    """Uses per feature, counting events (distinct usage_ids), not people."""
    return unique_uses(uses).groupBy("feature_name").agg(F.count(F.lit(1)).alias("uses"))


def monthly_feature_popularity(uses: DataFrame) -> DataFrame:
    """Distinct uses per month and feature; undated uses fall in a null month."""
    return (
        unique_uses(uses)
        .groupBy(month_label("usage_date").alias("month"), "feature_name")
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def feature_adoption_rate(uses: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct users of each feature, and that as a percentage of all customers.

    Users are counted from the events, orphans included, so the percentage can pass 100. The customer
    count is a scalar subquery.
    """
    users = (
        uses.select("feature_name", "customer_id")
        .distinct()
        .groupBy("feature_name")
        .agg(F.count("customer_id").alias("customers_used"))
    )
    total = customers.agg(F.count(F.lit(1))).scalar()
    return users.select(
        "feature_name",
        "customers_used",
        half_up(F.try_divide(F.lit(100.0) * F.col("customers_used"), total), 1).alias("adoption_pct"),
    )


def first_use_by_customer_feature(uses: DataFrame, feature: str | None = None) -> DataFrame:
    """Earliest valid use date per (customer, feature); null when no use of it has a valid date."""
    u = uses.where(F.col("feature_name").isNotNull())
    if feature is not None:
        u = u.where(F.col("feature_name") == F.lit(feature))
    return u.groupBy("customer_id", "feature_name").agg(F.min("usage_date").alias("first_use_date"))


def time_to_adopt(customers: DataFrame, uses: DataFrame, feature: str = "Investments") -> DataFrame:
    """Days from signup to first use of one feature, for known customers who used it (negatives kept)."""
    first = first_use_by_customer_feature(uses, feature)
    return first.join(customers.select("customer_id", "signup_date"), "customer_id").select(
        "customer_id",
        "signup_date",
        "first_use_date",
        F.datediff("first_use_date", "signup_date").alias("days_to_adopt"),
    )


def time_to_adopt_each_feature(customers: DataFrame, uses: DataFrame) -> DataFrame:
    """Days from signup to first use, for every known customer and every feature they used."""
    first = first_use_by_customer_feature(uses)
    return first.join(customers.select("customer_id", "signup_date"), "customer_id").select(
        "customer_id",
        "feature_name",
        "first_use_date",
        F.datediff("first_use_date", "signup_date").alias("days_to_adopt"),
    )


def adoption_summary(customers: DataFrame, uses: DataFrame, feature: str = "Investments") -> DataFrame:
    """One row: mean days to adopt (half-up, one decimal), adopters, and all customers."""
    adopters = time_to_adopt(customers, uses, feature).agg(
        half_up(F.avg("days_to_adopt"), 1).alias("avg_days_to_adopt"),
        F.count(F.lit(1)).alias("adopters"),
    )
    total = customers.agg(F.count(F.lit(1))).scalar()
    return adopters.select("avg_days_to_adopt", "adopters", total.alias("total_customers"))


def first_feature_after_signup(customers: DataFrame, uses: DataFrame) -> DataFrame:
    """Which feature customers use first on or after their signup day (earliest day, then lowest id).

    Uses are first reduced to the earliest use of each (customer, day), which bounds every customer to
    one row per day before the join with customers.
    """
    daily_first = (
        uses.where(F.col("usage_date").isNotNull())
        .groupBy("customer_id", "usage_date")
        .agg(F.min(F.struct("usage_id", "feature_name")).alias("_first"))
    )
    signed = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    joined = daily_first.join(signed, "customer_id").where(F.col("usage_date") >= F.col("signup_date"))
    per_customer = joined.groupBy("customer_id").agg(
        F.min(F.struct("usage_date", F.col("_first.usage_id").alias("usage_id"), F.col("_first.feature_name").alias("feature_name"))).alias("_f")
    )
    return per_customer.groupBy(F.col("_f.feature_name").alias("first_feature")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def day_set_counts(uses: DataFrame) -> DataFrame:
    """Customer-days per exact set of feature names used that day (`_set` sorted, `_days` counted).

    Uses need a customer, a feature name and a readable day. Each customer-day's set is built map-side,
    so a busy account ships one set per day and task rather than its rows; identical sets are then
    counted together, so the result has one row per distinct set.
    """
    return (
        uses.where(
            F.col("customer_id").isNotNull() & F.col("feature_name").isNotNull() & F.col("usage_date").isNotNull()
        )
        .groupBy("customer_id", "usage_date")
        .agg(F.array_sort(F.collect_set("feature_name")).alias("_set"))
        .groupBy("_set")
        .agg(F.count(F.lit(1)).alias("_days"))
    )


def feature_day_sets(uses: DataFrame) -> DataFrame:
    """How many customer-days used exactly each combination of features: the bundles used together.

    `features` lists the names in binary string order; single-feature days are their own bundle.
    """
    return day_set_counts(uses).select(
        F.col("_set").alias("features"),
        F.size("_set").cast("int").alias("feature_count"),
        F.col("_days").alias("customer_days"),
    )


def feature_co_usage(uses: DataFrame) -> DataFrame:
    """Customer-days on which two different features were both used, per unordered pair of features.

    Pairs are expanded once per distinct day set (see `day_set_counts`), weighted by its count of
    customer-days: no self-join, and the pair expansion grows with the number of distinct sets rather
    than with days.
    """
    sets = day_set_counts(uses).where(F.size("_set") >= 2)
    # Every (earlier, later) pair of names in the sorted set; sorting is by binary string order.
    pairs = F.flatten(
        F.transform(
            "_set",
            lambda a, i: F.transform(
                F.slice("_set", i + 2, F.size("_set")),
                lambda b: F.struct(a.alias("feature_a"), b.alias("feature_b")),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("_pair"), "_days")
        .groupBy(F.col("_pair.feature_a").alias("feature_a"), F.col("_pair.feature_b").alias("feature_b"))
        .agg(F.sum("_days").alias("customer_days"))
    )


def _journey_runs(uses: DataFrame, length: int, span: int, hot_rows: int) -> DataFrame:
    u = uses.select("customer_id", "usage_date", "usage_id", "feature_name")
    return ordered_runs(
        u, ["customer_id", "usage_date"], "usage_id", "feature_name", length, span, hot_rows, distinct_rows=True
    )


def feature_pair_counts(uses: DataFrame, span: int = DEFAULT_SPAN, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Counts of every (feature, next feature) pair within one customer-day, ordered by usage_id.

    Pairs whose next feature is null are dropped; a null current feature is kept.
    """
    runs = _journey_runs(uses, 2, span, hot_rows)
    pairs = runs.select(F.get("run", 0).alias("current_feature"), F.get("run", 1).alias("next_feature"))
    return (
        pairs.where(F.col("next_feature").isNotNull())
        .groupBy("current_feature", "next_feature")
        .agg(F.count(F.lit(1)).alias("times_this_sequence_happened"))
    )


def feature_transitions(uses: DataFrame, k: int = 10, span: int = DEFAULT_SPAN, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The k most frequent consecutive feature pairs within one customer-day.

    Customer-days holding more than about `hot_rows` uses are cut into blocks of `span` usage ids
    (see `operators.sequences`); the result does not depend on either setting.
    """
    return (
        feature_pair_counts(uses, span, hot_rows)
        .orderBy(
            F.col("times_this_sequence_happened").desc(),
            F.col("current_feature").asc_nulls_first(),
            F.col("next_feature").asc_nulls_first(),
        )
        .limit(k)
    )


def three_step_journeys(uses: DataFrame, k: int = 10, span: int = DEFAULT_SPAN, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The k most frequent runs of three consecutive features within one customer-day."""
    runs = _journey_runs(uses, 3, span, hot_rows)
    steps = runs.select(
        F.get("run", 0).alias("step_1"), F.get("run", 1).alias("step_2"), F.get("run", 2).alias("step_3")
    ).where(F.col("step_2").isNotNull() & F.col("step_3").isNotNull())
    return (
        steps.groupBy("step_1", "step_2", "step_3")
        .agg(F.count(F.lit(1)).alias("times"))
        .orderBy(
            F.col("times").desc(),
            F.col("step_1").asc_nulls_first(),
            F.col("step_2").asc_nulls_first(),
            F.col("step_3").asc_nulls_first(),
        )
        .limit(k)
    )


def stationary_shares(counts: dict[tuple[str, str], int], features: list[str]) -> dict[str, float]:
    """Steady state of the chain whose transition probabilities are the row-normalised pair counts.

    Solves share = share * P with the shares summing to one, by least squares on the stacked system.
    """
    starts = [f for f in features if sum(counts.get((f, g), 0) for g in features) > 0]
    n = len(starts)
    if n == 0:
        return {}
    idx = {f: i for i, f in enumerate(starts)}
    p = np.zeros((n, n))
    for (a, b), c in counts.items():
        if a in idx and b in idx:
            p[idx[a], idx[b]] += c
    # Pairs into a feature that never starts a pair leave the chain; renormalise over the kept ones.
    row = p.sum(axis=1, keepdims=True)
    row[row == 0] = 1.0
    p = p / row
    a = np.vstack([p.T - np.eye(n), np.ones((1, n))])
    rhs = np.zeros(n + 1)
    rhs[-1] = 1.0
    share, *_ = np.linalg.lstsq(a, rhs, rcond=None)
    return {f: float(share[idx[f]]) for f in starts}


def feature_transition_stationary(uses: DataFrame, span: int = DEFAULT_SPAN, features: list[str] | None = None) -> DataFrame:
    """Long-run share of each app feature in same-day journeys (steady state of the next-feature chain).

    The pair counts are a distributed aggregate; only the at most len(features)^2 counted cells reach
    the driver, where the small linear system is solved.
    """
    names = list(features or APP_FEATURES)
    counts = (
        feature_pair_counts(uses, span)
        .where(F.col("current_feature").isin(names) & F.col("next_feature").isin(names))
        .collect()
    )
    cells = {(r["current_feature"], r["next_feature"]): int(r["times_this_sequence_happened"]) for r in counts}
    shares = stationary_shares(cells, names)
    spark = uses.sparkSession
    return spark.createDataFrame(sorted(shares.items()), "feature_name string, share double")


def feature_retention_lift(
    customers: DataFrame,
    logins: DataFrame,
    uses: DataFrame,
    as_of: str = "2026-06-30",
    days: int = 60,
    within: int = 30,
) -> DataFrame:
    """Dormancy of customers who adopted each feature early against everyone else.

    Over customers with a readable signup day: early adopters of a feature first used it at most
    `within` days after signup (earlier uses count too); dormancy follows `dormant_customers`. For
    each feature with an early adopter: adopters, the share of them dormant, the others, the share
    of them dormant, and the lift (others' share minus adopters' share, in points).
    """
    from usagescope.operators.retention import last_login_by_customer

    signed = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    last = last_login_by_customer(logins).select("customer_id", "last_login")
    gap = F.datediff(F.lit(as_of).cast("date"), F.col("last_login"))
    flagged = signed.join(last, "customer_id", "left").select(
        "customer_id", "signup_date", (F.col("last_login").isNull() | (gap > F.lit(days))).alias("_dormant")
    )
    totals = flagged.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_dormant"), 1)).alias("d"))
    n_all, d_all = totals.select("n").scalar(), totals.select("d").scalar()
    early = (
        first_use_by_customer_feature(uses)
        .join(flagged, "customer_id")
        .where(F.datediff("first_use_date", "signup_date") <= F.lit(within))
    )
    per = early.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("adopters"), F.count(F.when(F.col("_dormant"), 1)).alias("_da")
    )
    others = n_all - F.col("adopters")
    a_pct = F.try_divide(F.lit(100.0) * F.col("_da"), F.col("adopters"))
    o_pct = F.try_divide(F.lit(100.0) * (d_all - F.col("_da")), others)
    return per.select(
        "feature_name",
        "adopters",
        half_up(a_pct, 1).alias("adopters_dormant_pct"),
        others.alias("others"),
        half_up(o_pct, 1).alias("others_dormant_pct"),
        half_up(o_pct - a_pct, 1).alias("retention_lift"),
    )
