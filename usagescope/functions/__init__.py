"""Column-level helpers shared by every operator: date parsing, money, month labels and hashing."""

from usagescope.functions.columns import (
    iso_day,
    month_label,
    week_start,
    to_cents,
    unit_draw,
    half_up,
    months_index,
)

__all__ = ["iso_day", "month_label", "week_start", "to_cents", "unit_draw", "half_up", "months_index"]
