"""The load job: raw tables in, typed and de-duplicated tables stored, an audit row per table out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagescope.functions import iso_day
from usagescope.sources.conform import (
    conform_customers,
    conform_feature_usage,
    conform_login_activity,
    conform_transactions,
)
from usagescope.sources.storage import replace_table
from usagescope.sources.tables import DATE_COLUMNS, TABLE_NAMES, read_table, table_path

DEDUPLICATED = ("login_activity", "feature_usage")

CONFORMERS = {
    "customers": conform_customers,
    "login_activity": conform_login_activity,
    "transactions": conform_transactions,
    "feature_usage": conform_feature_usage,
}


def load_bank_tables(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Read the four raw tables, conform them, replace the stored copies under `target_root`.

    Rerunning replaces each stored table, so nothing is added twice. Returns, per table, rows read,
    rows written and bad_dates: stored rows whose date is null though the raw text was not.
    """
    audits = []
    for name in TABLE_NAMES:
        raw = read_table(spark, source_root, name)
        date_col = DATE_COLUMNS[name]
        target = table_path(target_root, name)
        replace_table(CONFORMERS[name](raw), target)
        stored = spark.read.parquet(target)
        # The stored date is null exactly where the text was unreadable; count those whose raw text
        # was present, over the same de-duplicated rows that were stored.
        # Copies repeat the whole row, so filtering before de-duplicating counts the same rows while
        # shuffling only the few with unreadable dates.
        flagged = raw.where(F.col(date_col).isNotNull() & iso_day(date_col).isNull())
        if name in DEDUPLICATED:
            flagged = flagged.dropDuplicates([raw.columns[0]])
        bad = flagged.agg(F.count(F.lit(1))).scalar()
        audits.append(
            stored.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("table"),
                raw.agg(F.count(F.lit(1))).scalar().alias("rows_read"),
                "rows_written",
                bad.alias("bad_dates"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), audits)


def quarantine_bad_dates(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Store each raw table's rows with readable (or missing) dates apart from those with unreadable date text.

    Writes `<target_root>/clean/<table>.parquet` (rows as stored, repeated deliveries included) and
    `<target_root>/quarantine.parquet` with (table, row_id, raw_value) for every held-back row, then
    returns the stored quarantine table. Both are replaced on a rerun.
    """
    from usagescope.operators.quality import split_bad_dates

    held = []
    for name in TABLE_NAMES:
        raw = read_table(spark, source_root, name)
        clean, bad = split_bad_dates(raw, name)
        replace_table(clean, table_path(f"{target_root.rstrip('/')}/clean", name))
        held.append(
            bad.select(
                F.lit(name).alias("table"), F.col(raw.columns[0]).alias("row_id"), F.col(DATE_COLUMNS[name]).alias("raw_value")
            )
        )
    quarantine = f"{target_root.rstrip('/')}/quarantine.parquet"
    replace_table(reduce(lambda a, b: a.unionByName(b), held), quarantine)
    return spark.read.parquet(quarantine)
