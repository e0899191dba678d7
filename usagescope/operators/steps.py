"""What customers do inside a login session: journeys, drop-off and the money that each feature brings in.

Session steps name the login that they belong to, so order within a session is real order, and a session
never spans two logins. A repeated step_id is a full copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagescope.operators.sequences import ordered_runs
from usagescope.sources.conform import unique_logins


def session_journeys(steps: DataFrame) -> DataFrame:
    """How often each feature is opened right after another within a session, and its share of what follows."""
    runs = ordered_runs(steps.where("login_id is not null"), ["login_id"], "step_id", "feature_name", 2, distinct_rows=True)
    pairs = runs.select("login_id", F.get("run", 0).alias("current_feature"), F.get("run", 1).alias("next_feature"))
    per_session = pairs.where("next_feature is not null").groupBy("current_feature", "next_feature", "login_id").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_session.groupBy("current_feature", "next_feature").agg(F.sum("_n").alias("times"), F.count(F.lit(1)).alias("sessions"))
    followed = F.sum("times").over(Window.partitionBy("current_feature"))
    return counted.withColumn("share", F.col("times") / followed)


def feature_drop_off(steps: DataFrame, logins: DataFrame) -> DataFrame:
    """How often each feature is opened and completed, by how many customers, and how often a session ends there."""
    done = (F.col("outcome") == "completed").cast("long")
    # One row for each feature of a session: a busy session or customer doesn't weigh on the joins.
    per_session = (
        steps.dropDuplicates(["step_id"])
        .groupBy("login_id", "feature_name")
        .agg(F.count(F.lit(1)).alias("_opened"), F.coalesce(F.sum(done), F.lit(0)).alias("_completed"), F.max(F.struct("step_id", "outcome")).alias("_last"))
    )
    last = F.max("_last.step_id").over(Window.partitionBy("login_id"))
    ended = F.col("login_id").isNotNull() & (F.col("_last.step_id") == last)
    marked = per_session.select(
        "login_id",
        "feature_name",
        "_opened",
        "_completed",
        ended.cast("long").alias("_ended"),
        (ended & F.coalesce(F.col("_last.outcome").isin("abandoned", "failed"), F.lit(False))).cast("long").alias("_unfinished"),
    )
    who = unique_logins(logins).select("login_id", "customer_id")
    sums = [F.sum(c).alias(c) for c in ("_opened", "_completed", "_ended", "_unfinished")]
    per_customer = marked.join(who, "login_id", "left").groupBy("feature_name", "customer_id").agg(*sums)
    return per_customer.groupBy("feature_name").agg(
        F.sum("_opened").alias("opened"),
        F.sum("_completed").alias("completed"),
        (F.sum("_completed") / F.sum("_opened")).alias("completion_rate"),
        F.count("customer_id").alias("customers_opened"),
        F.count(F.when(F.col("_completed") > 0, F.col("customer_id"))).alias("customers_completed"),
        F.sum("_ended").alias("sessions_ended"),
        F.sum("_unfinished").alias("ended_unfinished"),
    )


def revenue_by_feature(steps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Gross transaction value of each feature; a transaction belongs to the first step that names it.

    Transactions that no step names, or whose step has no feature name, are the row without a name.
    """
    named = steps.where("transaction_id is not null").groupBy("transaction_id").agg(F.min(F.struct("step_id", "feature_name")).alias("_first"))
    per_customer = (
        transactions.join(named, "transaction_id", "left")
        .groupBy(F.col("_first.feature_name").alias("feature_name"), "customer_id")
        .agg(F.sum("amount").alias("_value"), F.count(F.lit(1)).alias("_n"))
    )
    return per_customer.groupBy("feature_name").agg(
        F.sum("_value").cast("decimal(28,2)").alias("revenue"), F.sum("_n").alias("transactions"), F.count("customer_id").alias("customers")
    )


def transaction_login_lookup(transactions: DataFrame, logins: DataFrame, steps: DataFrame) -> DataFrame:
    """The visit behind each transaction that no session step names: the customer's latest login up to its day.

    Of several logins on one day the last one counts. Logins and transactions are first reduced to one row per
    customer and day, so that an account with very many of either has no more rows to put in order than the
    calendar has days. A transaction without a customer, a day or an earlier login keeps nulls.
    """
    named = steps.where("transaction_id is not null").select("transaction_id").distinct()
    unnamed = transactions.join(named, "transaction_id", "left_anti").select("transaction_id", "customer_id", F.col("transaction_date").alias("day"))
    paid = unnamed.select("customer_id", "day", F.lit(None).cast("long").alias("login_id"))
    visited = logins.select("customer_id", F.col("login_date").alias("day"), "login_id")
    days = (
        paid.unionByName(visited)
        .where("customer_id is not null and day is not null")
        .groupBy("customer_id", "day")
        .agg(F.max("login_id").alias("_login"), F.max(F.col("login_id").isNull()).alias("_paid"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("day")
    visit = F.last(F.when(F.col("_login").isNotNull(), F.struct("_login", "day")), ignorenulls=True).over(so_far)
    visits = days.withColumn("_visit", visit).where("_paid").select("customer_id", "day", "_visit")
    return unnamed.join(visits, ["customer_id", "day"], "left").select(
        "transaction_id",
        F.col("_visit._login").alias("login_id"),
        F.col("_visit.day").alias("login_date"),
        F.datediff("day", "_visit.day").alias("days_before"),
    )
