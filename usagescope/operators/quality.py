"""Load audits and data checks: row counts, key violations, orphans, bad dates and inconsistent events.

These work on the raw tables as stored (date text, repeated deliveries included) unless a docstring
says otherwise, because that is what they audit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagescope import REPORTING_DATE
from usagescope.functions import iso_day
from usagescope.sources.conform import unique_uses
from usagescope.sources.tables import DATE_COLUMNS, TABLE_KEYS

EVENT_TABLES = ("login_activity", "transactions", "feature_usage")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows stored in each table, repeated rows included; one row per table."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    )


def primary_key_violations(tables: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Key values carried by two or more rows, and a null-key row per table that has null keys.

    Few keys repeat, so they are shuffled before they are counted: otherwise each task would also hold all that it reads.
    Null keys, of which there may be many, are counted where they are read.
    """
    keys = keys or TABLE_KEYS
    frames = []
    for name, df in tables.items():
        found = df.select(F.col(keys[name]).alias("key_value"))
        filled = found.where(F.col("key_value").isNotNull()).repartition("key_value")
        repeated = filled.groupBy("key_value").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        missing = found.where(F.col("key_value").isNull()).groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
        bad = repeated.unionByName(missing)
        frames.append(bad.select(F.lit(name).alias("table"), F.col("key_value").cast("bigint"), "rows"))
    return _union(frames)


def orphan_events(customers: DataFrame, events: dict[str, DataFrame]) -> DataFrame:
    """Per event table, each non-null customer_id naming no customer, with its row count.

    Events are counted per customer_id first (map-side), so only one row per id meets the anti join.
    """
    known = customers.select("customer_id")
    frames = []
    for name, df in events.items():
        counted = (
            df.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        orphans = counted.join(known, "customer_id", "left_anti")
        frames.append(orphans.select(F.lit(name).alias("table"), "customer_id", "rows"))
    return _union(frames)


def bad_date_flag(df: DataFrame, date_col: str):
    """True where the date text is present but not a valid yyyy-MM-dd day after trimming."""
    return F.col(date_col).isNotNull() & iso_day(date_col).isNull()


def quarantine_bad_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose date text is present but unreadable: table, the row's id and the text as stored."""
    frames = []
    for name, df in tables.items():
        date_col, key = DATE_COLUMNS[name], TABLE_KEYS[name]
        frames.append(
            df.where(bad_date_flag(df, date_col)).select(
                F.lit(name).alias("table"), F.col(key).alias("row_id"), F.col(date_col).alias("raw_value")
            )
        )
    return _union(frames)


def split_bad_dates(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of one raw table, split on its date text."""
    flag = bad_date_flag(df, DATE_COLUMNS[name])
    return df.where(~flag), df.where(flag)


def events_after_reporting_date(typed_events: dict[str, DataFrame], as_of: str = REPORTING_DATE) -> DataFrame:
    """Distinct events per table dated after `as_of` (typed tables: dates already parsed)."""
    frames = []
    for name, df in typed_events.items():
        date_col, key = DATE_COLUMNS[name], TABLE_KEYS[name]
        late = df.where(F.col(date_col) > F.lit(as_of).cast("date")).select(
            F.lit(name).alias("table"), F.col(key).alias("event_id"), F.col(date_col).alias("event_date")
        )
        frames.append(late.distinct())
    return _union(frames)


def usage_before_signup(customers: DataFrame, uses: DataFrame) -> DataFrame:
    """Distinct feature uses of known customers dated before that customer's signup day (typed tables)."""
    signed = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    dated = unique_uses(uses.where(F.col("usage_date").isNotNull())).select("usage_id", "customer_id", "usage_date")
    return (
        dated.join(signed, "customer_id")
        .where(F.col("usage_date") < F.col("signup_date"))
        .select("usage_id", "customer_id", "usage_date", "signup_date")
    )


def uses_without_login(uses: DataFrame, logins: DataFrame) -> DataFrame:
    """Distinct dated feature uses on a day their customer has no login (typed tables)."""
    login_days = (
        logins.where(F.col("customer_id").isNotNull() & F.col("login_date").isNotNull())
        .select("customer_id", F.col("login_date").alias("usage_date"))
        .distinct()
    )
    dated = unique_uses(
        uses.where(F.col("customer_id").isNotNull() & F.col("usage_date").isNotNull())
    ).select("usage_id", "customer_id", "usage_date")
    missing = dated.join(login_days, ["customer_id", "usage_date"], "left_anti")
    return missing.select("usage_id", "customer_id", "usage_date")
