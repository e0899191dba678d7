"""Customers over time: who joins, stays, returns and leaves each month, and how long accounts stay in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagescope import DORMANCY_DAYS, REPORTING_DATE
from usagescope.functions import months_index
from usagescope.sources.conform import unique_logins


def active_customer_flow(logins: DataFrame) -> DataFrame:
    """Each month's active customers as new, kept and returned ones, and those lost since the month before."""
    months = (
        logins.where("customer_id is not null and login_date is not null").select("customer_id", months_index("login_date").alias("m")).distinct()
    )
    own = Window.partitionBy("customer_id").orderBy("m")
    around = months.withColumns({"_before": F.lag("m").over(own), "_after": F.lead("m").over(own)})
    one = F.lit(1)
    active = around.groupBy("m").agg(
        F.count(one).alias("active"),
        F.count(F.when(F.col("_before").isNull(), one)).alias("new"),
        F.count(F.when(F.col("_before") == F.col("m") - 1, one)).alias("kept"),
        F.count(F.when(F.col("_before") < F.col("m") - 1, one)).alias("returned"),
    )
    gone = around.where("_after is null or _after > m + 1").groupBy((F.col("m") + 1).alias("m")).agg(F.count(one).alias("lost"))
    span = active.agg(F.min("m").alias("_first"), F.max("m").alias("_last")).where("_first is not null")
    every = span.select(F.explode(F.sequence("_first", "_last")).alias("m"))
    label = F.format_string("%04d-%02d", F.floor((F.col("m") - 1) / 12).cast("int"), ((F.col("m") - 1) % 12 + 1).cast("int"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("active", "new", "kept", "returned", "lost")]
    return every.join(active, "m", "left").join(gone, "m", "left").select(label.alias("month"), *counts)


def lapse_survival_curve(customers: DataFrame, logins: DataFrame, as_of: str = REPORTING_DATE, days: int = DORMANCY_DAYS) -> DataFrame:
    """Share of each account type's customers still using the app so many days after signup (Kaplan-Meier).

    A customer's lifetime ends with the last login up to `as_of`. It has lapsed if that is more than `days`
    ago; otherwise it only counts as at risk up to then.
    """
    cut = F.lit(as_of).cast("date")
    last = logins.where(F.col("login_date") <= cut).groupBy("customer_id").agg(F.max("login_date").alias("_last"))
    lives = customers.join(last, "customer_id").where("_last >= signup_date")
    ends = lives.groupBy("account_type", F.datediff("_last", "signup_date").alias("lifetime_days")).agg(
        F.count(F.lit(1)).alias("_ended"), F.count(F.when(F.datediff(cut, "_last") > days, F.lit(1))).alias("lapsed")
    )
    # One row for each account type and day: the windows hold as many rows as there are days.
    longest_first = Window.partitionBy("account_type").orderBy(F.desc("lifetime_days"))
    at_risk = ends.withColumn("at_risk", F.sum("_ended").over(longest_first)).where("lapsed > 0")
    shortest_first = Window.partitionBy("account_type").orderBy("lifetime_days")
    stayed = F.collect_list(1 - F.col("lapsed") / F.col("at_risk")).over(shortest_first)
    survival = F.aggregate(stayed, F.lit(1.0), lambda product, share: product * share)
    return at_risk.select("account_type", "lifetime_days", "at_risk", "lapsed", survival.alias("survival"))


#: About one customer in twenty with a steady rhythm scores higher than this by chance.
CHANGED = 1.358


def customer_change_points(customers: DataFrame, logins: DataFrame, as_of: str = REPORTING_DATE, least: float = CHANGED) -> DataFrame:
    """When each customer's login rhythm changed most, for those whose `score` is above `least`.

    The running number of logins since signup is compared with a steady rhythm of as many logins. Where both lie
    furthest apart, the old rhythm ends. They can only do so right before or right after a day with logins, so
    one row per customer and login day is enough. Distances are compared as whole numbers, the first day wins.
    """
    end = F.lit(as_of).cast("date")
    signed = customers.where(F.col("signup_date") <= end).select("customer_id", "signup_date", (F.datediff(end, "signup_date") + 1).cast("long").alias("n"))
    daily = unique_logins(logins).groupBy("customer_id", "login_date").agg(F.count(F.lit(1)).alias("_logins"))
    own = Window.partitionBy("customer_id", "signup_date")
    days = (
        signed.join(daily, "customer_id")
        .where(F.col("login_date").between(F.col("signup_date"), end))
        .withColumn("_until", F.sum("_logins").over(own.orderBy("login_date")))
        .withColumn("_all", F.sum("_logins").over(own))
    )
    before = F.datediff("login_date", "signup_date").cast("long")
    ends = F.array(F.struct(before.alias("k"), (F.col("_until") - F.col("_logins")).alias("s")), F.struct((before + 1).alias("k"), F.col("_until").alias("s")))
    points = days.select("customer_id", "signup_date", "n", "_all", F.explode(ends).alias("_at")).where("_at.k between 1 and n - 1")
    gap = F.abs(F.col("_at.s") * F.col("n") - F.col("_all") * F.col("_at.k"))
    furthest = points.groupBy("customer_id", "signup_date", "n", "_all").agg(F.max(F.struct(gap.alias("gap"), (-F.col("_at.k")).alias("k"), F.col("_at.s").alias("s"))).alias("_max"))
    k, seen = -F.col("_max.k"), F.col("_max.s")
    return furthest.select(
        "customer_id",
        F.date_add("signup_date", k.cast("int")).alias("change_date"),
        (seen / k).alias("logins_per_day_before"),
        ((F.col("_all") - seen) / (F.col("n") - k)).alias("logins_per_day_after"),
        (F.col("_max.gap") / F.col("n") / F.sqrt("_all")).alias("score"),
    ).where(F.col("score") > least)
