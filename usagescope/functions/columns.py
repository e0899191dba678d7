"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of date text before it is read.
_BLANKS = " \t\r\n"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(text: str | Column) -> Column:
    """Read date text as a day: trimmed, written exactly yyyy-MM-dd and a real calendar day, else null.

    The pattern check rejects other layouts (2026/03/05, 05-03-2026, 2026-3-5) that a plain cast would
    accept; the cast then rejects impossible days such as 2026-02-30.
    """
    t = F.trim(_col(text), F.lit(_BLANKS))
    return F.when(t.rlike(_ISO_DAY), t.try_cast("date"))


def month_label(day: str | Column) -> Column:
    """Calendar month of a date as yyyy-MM text; null stays null."""
    return F.date_format(_col(day), "yyyy-MM")


def months_index(day: str | Column) -> Column:
    """year * 12 + month, so that month differences are plain subtraction."""
    d = _col(day)
    return F.year(d) * 12 + F.month(d)


def week_start(day: str | Column) -> Column:
    """Monday on or before the day."""
    return F.next_day(F.date_sub(_col(day), 7), "Mon")


def to_cents(amount: str | Column) -> Column:
    """A float amount as exact money: rounded half-up to two decimals, as decimal(18,2)."""
    return _col(amount).cast("decimal(18,2)")


def half_up(x: str | Column, places: int = 1) -> Column:
    """Round a mean or percentage half-up and return it as a double."""
    return F.round(_col(x), places).cast("double")


def unit_draw(seed: int, salt: str, key: str | Column) -> Column:
    """Repeatable uniform number in [0, 1) for a row key.

    The first 13 hex digits (52 bits) of md5('<seed>:<salt>:<key>') divided by 2^52. It depends only on
    the key, never on partitioning or row order, so samples and assignments are stable across runs and
    cluster sizes.
    """
    text = F.concat(F.lit(f"{seed}:{salt}:"), _col(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(float(2**52))
