"""The tables as they stood on a past day, so that any analysis can be rerun as of then."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagescope.functions import iso_day
from usagescope.sources.tables import DATE_COLUMNS, TABLE_KEYS, BankTables, read_bank_tables, table_path


def cut_back(tables: BankTables, as_of: str) -> BankTables:
    """Raw tables without what happened after `as_of`: customers signed up and events dated by then, each once.

    Rows without a readable date are left out. Events are cut by their own date alone.
    """

    def cut(name: str, rows: DataFrame) -> DataFrame:
        kept = rows.where(iso_day(DATE_COLUMNS[name]) <= F.lit(as_of).cast("date"))
        return kept.dropDuplicates([TABLE_KEYS[name]]) if name in ("login_activity", "feature_usage") else kept

    return BankTables(*(cut(name, rows) for name, rows in tables.by_name().items()))


def write_snapshot(spark: SparkSession, root: str, target: str, as_of: str = "2026-03-31") -> DataFrame:
    """Write the four tables cut back to `as_of` under the new folder `target` and list the rows in them."""
    for name, rows in cut_back(read_bank_tables(spark, root), as_of).by_name().items():
        rows.write.parquet(table_path(target, name))
    listed = [
        rows.select(
            F.lit(name).alias("table"), F.col(TABLE_KEYS[name]).alias("row_id"), "customer_id", iso_day(DATE_COLUMNS[name]).alias("day")
        )
        for name, rows in read_bank_tables(spark, target).by_name().items()
    ]
    return reduce(DataFrame.unionByName, listed)
