"""Repair of misspelt names and dates in the stored tables, with a report of every change."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagescope.functions import iso_day
from usagescope.sources.tables import APP_FEATURES, DATE_COLUMNS, PROVINCES, read_bank_tables, table_path

#: Columns that hold one of a list of names, per table.
LISTED_NAMES = {"customers": {"province": PROVINCES}, "feature_usage": {"feature_name": APP_FEATURES}}

_BLANKS = " \t\r\n"


def clean_name(text: str | Column, names: list[str]) -> Column:
    """The listed name that the text spells, whatever its A-Z case and white space; null if there is none."""
    stored = F.col(text) if isinstance(text, str) else text
    single = F.regexp_replace(F.trim(stored, F.lit(_BLANKS)), f"[{_BLANKS}]+", " ")
    spelt = F.translate(single, ascii_uppercase, ascii_lowercase)
    known = F.create_map(*[F.lit(x) for name in names for x in (name.lower(), name)])
    # Most names are clean already, and comparing them costs far less than taking them apart.
    return F.when(stored.isin(names), stored).otherwise(F.try_element_at(known, spelt))


def clean_date(text: str | Column) -> Column:
    """The day as yyyy-MM-dd text if it is a real one written yyyy-MM-dd, yyyy/MM/dd or dd-MM-yyyy, else null."""
    stored = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(stored, F.lit(_BLANKS))
    dashed = F.regexp_replace(trimmed, r"^([0-9]{4})/([0-9]{2})/([0-9]{2})$", "$1-$2-$3")
    read = iso_day(F.regexp_replace(dashed, r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$", "$3-$2-$1")).cast("string")
    # Most dates are clean already: they read as a day that is written just so. Years of five digits make longer text.
    clean = (F.length(stored) == 10) & (stored.try_cast("date").cast("string") == stored)
    return F.when(clean, stored).otherwise(read)


def clean_stored_values(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Write repaired copies of the four tables under the new folder `target_root` and report the changes.

    The copies keep every row and the columns of the raw tables. Names that spell no listed one stay as they
    are; dates that can't be read become null. The report has one row per table, column and stored value that
    was changed or could not be repaired (clean_value is then null), with the number of rows that hold it.
    """
    changes = []
    for name, raw in read_bank_tables(spark, source_root).by_name().items():
        names = {c: clean_name(F.col(c), listed) for c, listed in LISTED_NAMES.get(name, {}).items()}
        dates = {DATE_COLUMNS[name]: clean_date(F.col(DATE_COLUMNS[name]))}
        repaired = raw.withColumns({c: F.coalesce(clean, c) for c, clean in names.items()} | dates)
        repaired.write.parquet(table_path(target_root, name))
        # Spark moves the filter before the count, so clean values, which are told cheaply, are never grouped.
        for column, clean in (names | dates).items():
            counted = raw.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
            changes.append(
                counted.withColumn("clean_value", clean)
                .where(~F.col("clean_value").eqNullSafe(F.col(column)))
                .select(F.lit(name).alias("table"), F.lit(column).alias("column"), F.col(column).alias("stored_value"), "clean_value", "rows")
            )
    return reduce(DataFrame.unionByName, changes)
