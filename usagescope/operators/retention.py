"""Dormancy, churn and return: when customers were last seen and how their activity lapses.

A customer is dormant when the reporting date minus the last valid login date exceeds `days` (so
exactly `days` is still active). Logins after the reporting date are not cut off: they make a customer
active. Two rules coexist on purpose: `dormant_customers` starts from every customer and flags those
never seen; `customer_status` only labels customers with a login row, and one whose login dates are
all unreadable counts as Active.

Per-customer sequences (streaks, gaps, returns) first reduce logins to distinct (customer, day) pairs;
the date span is a calendar range, so even the busiest account has a bounded number of rows per window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagescope import DORMANCY_DAYS, REPORTING_DATE
from usagescope.functions import half_up, month_label, months_index
from usagescope.sources.conform import unique_logins, unique_uses


def _as_of(as_of: str):
    return F.lit(as_of).cast("date")


def last_login_by_customer(logins: DataFrame) -> DataFrame:
    """Per non-null customer_id: login rows present, latest and earliest valid login date."""
    return (
        logins.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("login_date").alias("last_login"), F.min("login_date").alias("first_login"))
    )


def dormant_customers(
    customers: DataFrame, logins: DataFrame, as_of: str = REPORTING_DATE, days: int = DORMANCY_DAYS
) -> DataFrame:
    """Customers last seen more than `days` before `as_of`, or never seen with a valid date."""
    last = last_login_by_customer(logins).select("customer_id", "last_login")
    gap = F.datediff(_as_of(as_of), F.col("last_login"))
    return (
        customers.select("customer_id", "province", "account_type")
        .join(last, "customer_id", "left")
        .where(F.col("last_login").isNull() | (gap > F.lit(days)))
        .select("customer_id", "province", "account_type", "last_login", gap.alias("days_since_last_login"))
    )


def dormant_count(
    customers: DataFrame, logins: DataFrame, as_of: str = REPORTING_DATE, days: int = DORMANCY_DAYS
) -> DataFrame:
    """One row: the number of rows of `dormant_customers`."""
    return dormant_customers(customers, logins, as_of, days).agg(F.count(F.lit(1)).alias("dormant_customers"))


def customer_status(
    customers: DataFrame, logins: DataFrame, as_of: str = REPORTING_DATE, days: int = DORMANCY_DAYS
) -> DataFrame:
    """Active or Dormant for each customer with at least one login row, whatever its date."""
    last = last_login_by_customer(logins).select("customer_id", "last_login")
    gap = F.datediff(_as_of(as_of), F.col("last_login"))
    return (
        customers.select("customer_id")
        .join(last, "customer_id")
        .select("customer_id", F.when(gap > F.lit(days), "Dormant").otherwise("Active").alias("status"))
    )


def login_rollup(logins: DataFrame) -> DataFrame:
    """Per customer: distinct logins, summed minutes, mean minutes over timed logins, last valid date."""
    return (
        unique_logins(logins)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("logins"),
            F.sum("session_minutes").alias("total_minutes"),
            F.avg("session_minutes").alias("avg_session"),
            F.max("login_date").alias("last_login"),
        )
    )


def transaction_rollup(transactions: DataFrame) -> DataFrame:
    """Per customer: transaction rows, summed money, earliest and latest valid transaction date."""
    return (
        transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("total_value"),
            F.min("transaction_date").alias("first_transaction_date"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )


def usage_rollup(uses: DataFrame) -> DataFrame:
    """Per customer: distinct uses and distinct non-null feature names."""
    per_feature = (
        unique_uses(uses)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "feature_name")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_feature.groupBy("customer_id").agg(
        F.sum("_n").alias("feature_uses"), F.count("feature_name").alias("distinct_features")
    )


def churn_comparison(
    customers: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    uses: DataFrame,
    as_of: str = REPORTING_DATE,
    days: int = DORMANCY_DAYS,
) -> DataFrame:
    """Active against dormant customers: head count and per-customer means of their activity.

    Each fact is reduced to one row per customer before the joins, so no join fans out and no hot
    customer skews a join. Session length is a mean of per-customer means.
    """
    dormant = F.datediff(_as_of(as_of), F.col("last_login")) > F.lit(days)
    base = (
        customers.select("customer_id")
        .join(login_rollup(logins), "customer_id")
        .select("customer_id", "logins", "avg_session", F.when(dormant, "Dormant").otherwise("Active").alias("status"))
        .join(transaction_rollup(transactions).select("customer_id", "transactions"), "customer_id", "left")
        .join(usage_rollup(uses).select("customer_id", "feature_uses"), "customer_id", "left")
    )
    return base.groupBy("status").agg(
        F.count(F.lit(1)).alias("customers"),
        half_up(F.avg(F.coalesce("logins", F.lit(0))), 1).alias("avg_logins"),
        half_up(F.avg("avg_session"), 1).alias("avg_session_minutes"),
        half_up(F.avg(F.coalesce("transactions", F.lit(0))), 1).alias("avg_transactions"),
        half_up(F.avg(F.coalesce("feature_uses", F.lit(0))), 1).alias("avg_feature_uses"),
    )


def customer_profile(
    customers: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    uses: DataFrame,
    as_of: str = REPORTING_DATE,
    days: int = DORMANCY_DAYS,
) -> DataFrame:
    """One row per customer with login, transaction and feature activity and the dormancy flag."""
    gap = F.datediff(_as_of(as_of), F.col("last_login"))
    return (
        customers.select("customer_id")
        .join(login_rollup(logins), "customer_id", "left")
        .join(transaction_rollup(transactions), "customer_id", "left")
        .join(usage_rollup(uses), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("logins", F.lit(0)).alias("logins"),
            "total_minutes",
            "last_login",
            F.coalesce("transactions", F.lit(0)).alias("transactions"),
            "total_value",
            F.coalesce("feature_uses", F.lit(0)).alias("feature_uses"),
            F.coalesce("distinct_features", F.lit(0)).alias("distinct_features"),
            (F.col("last_login").isNull() | (gap > F.lit(days))).alias("dormant"),
        )
    )


def month_ends(first: str, last: str) -> list[_dt.date]:
    """Last day of every month from the month of `first` to the month of `last`."""
    y, m = int(first[:4]), int(first[5:7])
    end = (int(last[:4]), int(last[5:7]))
    out = []
    while (y, m) <= end:
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(_dt.date(ny, nm, 1) - _dt.timedelta(days=1))
        y, m = ny, nm
    return out


def monthly_dormancy_snapshots(
    customers: DataFrame,
    logins: DataFrame,
    days: int = DORMANCY_DAYS,
    first_month: str = "2025-11",
    last_month: str = "2026-06",
) -> DataFrame:
    """The dormancy rule rerun at every month end: customers signed up by then, and how many are dormant.

    Each customer's latest login per calendar month is gathered into a short array (one entry per
    month with a login), and every snapshot reads the latest entry on or before it. Snapshot dates are
    a literal array exploded per customer, so the work is customers x snapshots, never a join of
    snapshots with events.
    """
    snaps = [F.lit(d) for d in month_ends(first_month, last_month)]
    monthly_last = (
        logins.where(F.col("customer_id").isNotNull() & F.col("login_date").isNotNull())
        .groupBy("customer_id", F.last_day("login_date").alias("_month_end"))
        .agg(F.max("login_date").alias("_last"))
    )
    history = monthly_last.groupBy("customer_id").agg(
        F.collect_list(F.struct("_month_end", "_last")).alias("_history")
    )
    signed = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    per_snapshot = (
        signed.join(history, "customer_id", "left")
        .select("customer_id", "signup_date", "_history", F.explode(F.array(*snaps)).alias("snapshot_date"))
        .where(F.col("signup_date") <= F.col("snapshot_date"))
    )
    seen = F.filter(F.coalesce("_history", F.array()), lambda h: h["_month_end"] <= F.col("snapshot_date"))
    last_login = F.array_max(F.transform(seen, lambda h: h["_last"]))
    flagged = per_snapshot.select(
        "snapshot_date",
        (last_login.isNull() | (F.datediff("snapshot_date", last_login) > F.lit(days))).alias("_dormant"),
    )
    counts = flagged.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_dormant"), 1)).alias("dormant_customers"),
    )
    all_snaps = logins.sparkSession.createDataFrame(
        [(d,) for d in month_ends(first_month, last_month)], "snapshot_date date"
    )
    return all_snaps.join(counts, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("dormant_customers", F.lit(0)).alias("dormant_customers"),
    )


def churn_by_month(
    customers: DataFrame, logins: DataFrame, as_of: str = REPORTING_DATE, days: int = DORMANCY_DAYS
) -> DataFrame:
    """Churned customers by the month they crossed the dormancy threshold (last login + days + 1)."""
    last = last_login_by_customer(logins).where(F.col("last_login").isNotNull())
    churned = (
        customers.select("customer_id")
        .join(last, "customer_id")
        .where(F.datediff(_as_of(as_of), F.col("last_login")) > F.lit(days))
    )
    return churned.groupBy(month_label(F.date_add("last_login", days + 1)).alias("month")).agg(
        F.count(F.lit(1)).alias("churned_customers")
    )


def signup_cohort_retention(customers: DataFrame, logins: DataFrame) -> DataFrame:
    """For each signup month, distinct customers active in each month since signup (negatives kept)."""
    cohorts = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id",
        month_label("signup_date").alias("cohort_month"),
        months_index("signup_date").alias("_signup_m"),
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (
        logins.where(F.col("login_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", months_index("login_date").alias("_login_m"))
        .distinct()
    )
    joined = active_months.join(cohorts, "customer_id")
    matrix = joined.groupBy(
        "cohort_month", (F.col("_login_m") - F.col("_signup_m")).cast("int").alias("months_since_signup")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    return matrix.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_signup", "active_customers", "cohort_size"
    )


def _login_days(logins: DataFrame) -> DataFrame:
    # One row per customer and calendar day: the per-customer windows below then hold at most one row
    # per day of the calendar, however many logins a busy account makes. Few days repeat, so they are
    # shuffled before copies are dropped: otherwise each task would also hold all that it reads.
    return (
        logins.where(F.col("customer_id").isNotNull() & F.col("login_date").isNotNull())
        .select("customer_id", F.col("login_date").alias("day"))
        .repartition("customer_id", "day")
        .distinct()
    )


def login_streaks(logins: DataFrame) -> DataFrame:
    """Each customer's longest run of consecutive login days, and the last day of that run (latest on ties)."""
    days = _login_days(logins)
    w = Window.partitionBy("customer_id").orderBy("day")
    runs = days.withColumn("_run", F.date_sub("day", F.row_number().over(w).cast("int")))
    per_run = runs.groupBy("customer_id", "_run").agg(
        F.count(F.lit(1)).cast("int").alias("_len"), F.max("day").alias("_end")
    )
    best = per_run.groupBy("customer_id").agg(F.max(F.struct("_len", "_end")).alias("_best"))
    return best.select(
        "customer_id",
        F.col("_best._len").alias("longest_streak_days"),
        F.col("_best._end").alias("streak_end"),
    )


def _day_gaps(logins: DataFrame) -> DataFrame:
    days = _login_days(logins)
    w = Window.partitionBy("customer_id").orderBy("day")
    prev = F.lag("day").over(w)
    return days.select("customer_id", prev.alias("_prev"), "day", F.datediff("day", prev).alias("_gap"))


def login_gaps(logins: DataFrame) -> DataFrame:
    """Per customer with two or more login days: day count, mean and longest gap between neighbours."""
    gaps = _day_gaps(logins)
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("login_days"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").alias("max_gap_days"),
    )
    return per.where(F.col("login_days") >= 2)


def reactivated_customers(logins: DataFrame, days: int = DORMANCY_DAYS) -> DataFrame:
    """Every return after a spell of more than `days` days without a login."""
    return (
        _day_gaps(logins)
        .where(F.col("_gap") > F.lit(days))
        .select(
            "customer_id",
            F.col("_prev").alias("lapsed_after"),
            F.col("day").alias("returned_on"),
            F.col("_gap").alias("gap_days"),
        )
    )


def active_without_transactions(customers: DataFrame, logins: DataFrame, transactions: DataFrame) -> DataFrame:
    """Known customers with a login and no transaction at all: a conversion target list."""
    per = (
        unique_logins(logins)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("logins"))
    )
    payers = transactions.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (
        customers.select("customer_id", "province", "account_type")
        .join(per, "customer_id")
        .join(payers, "customer_id", "left_anti")
    )


def time_to_first_transaction(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Days from signup to the first valid transaction date, for customers with a transaction."""
    first = transaction_rollup(transactions).select("customer_id", "first_transaction_date")
    return customers.select("customer_id", "signup_date").join(first, "customer_id").select(
        "customer_id",
        "signup_date",
        "first_transaction_date",
        F.datediff("first_transaction_date", "signup_date").alias("days_to_first_transaction"),
    )


def _first_day_on_or_after_signup(facts: DataFrame, date_col: str, signed: DataFrame, name: str) -> DataFrame:
    """Days from signup to a customer's first dated event on or after the signup day."""
    days = (
        facts.where(F.col("customer_id").isNotNull() & F.col(date_col).isNotNull())
        .select("customer_id", F.col(date_col).alias("_day"))
        .distinct()
    )
    return (
        days.join(signed, "customer_id")
        .where(F.col("_day") >= F.col("signup_date"))
        .groupBy("customer_id")
        .agg(F.min(F.datediff("_day", "signup_date")).alias(name))
    )


def onboarding_funnel(
    customers: DataFrame,
    logins: DataFrame,
    uses: DataFrame,
    transactions: DataFrame,
    windows: tuple[int, ...] = (7, 30, 90),
) -> DataFrame:
    """How many customers log in, use a feature and transact within each window after signup.

    Customers with a readable signup day form the base; an event counts if it is dated from the
    signup day to `window` days after it. Events are reduced to distinct (customer, day) pairs before
    meeting the customers, so the busiest account adds at most one row per day.
    """
    signed = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    firsts = (
        signed.select("customer_id")
        .join(_first_day_on_or_after_signup(logins, "login_date", signed, "_login"), "customer_id", "left")
        .join(_first_day_on_or_after_signup(uses, "usage_date", signed, "_use"), "customer_id", "left")
        .join(_first_day_on_or_after_signup(transactions, "transaction_date", signed, "_txn"), "customer_id", "left")
    )
    per_window = firsts.select("_login", "_use", "_txn", F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days"))

    def reached(c: str):
        return F.count(F.when(F.col(c) <= F.col("window_days"), 1))

    counts = per_window.groupBy("window_days").agg(
        F.count(F.lit(1)).alias("customers"),
        reached("_login").alias("logged_in"),
        reached("_use").alias("used_feature"),
        reached("_txn").alias("transacted"),
    )
    def pct(c: str):
        return half_up(F.try_divide(F.lit(100.0) * F.col(c), F.col("customers")), 1)

    return counts.select(
        F.col("window_days").cast("int").alias("window_days"),
        "customers",
        "logged_in",
        "used_feature",
        "transacted",
        pct("logged_in").alias("logged_in_pct"),
        pct("used_feature").alias("used_feature_pct"),
        pct("transacted").alias("transacted_pct"),
    )


def retention_test_readout(campaign: DataFrame, logins: DataFrame, start: str, as_of: str, control: str = "control") -> DataFrame:
    """How many customers of each cell came back, and how far each cell is ahead of the one held back.

    `campaign` has one row per customer with its cell. A customer returned who logged in after `start` and by
    `as_of`. lift is the difference in return rates from the control cell and standard_error that of the
    difference; both are null for the control cell, and everywhere if no customer was held back.
    """
    later = logins.where((F.col("login_date") > F.lit(start).cast("date")) & (F.col("login_date") <= F.lit(as_of).cast("date")))
    back = later.select("customer_id").distinct().withColumn("back", F.lit(1))
    cells = (
        campaign.join(back, "customer_id", "left")
        .groupBy("cell")
        .agg(F.count("*").alias("customers"), F.count("back").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("customers"))
        .withColumn("variance", F.col("return_rate") * (1 - F.col("return_rate")) / F.col("customers"))
    )
    # One row that holds all cells, which are as few as the campaign's messages.
    together = cells.agg(F.collect_list(F.struct(*cells.columns)).alias("cells"))
    held_back = F.get(F.filter("cells", lambda c: c["cell"] == control), 0)
    each = together.select(held_back.alias("base"), F.explode("cells").alias("c")).select("base", "c.*")
    treated = F.col("cell") != control
    return each.select(
        "cell",
        "customers",
        "returned",
        "return_rate",
        F.when(treated, F.col("return_rate") - F.col("base.return_rate")).alias("lift"),
        F.when(treated, F.sqrt(F.col("variance") + F.col("base.variance"))).alias("standard_error"),
    )
