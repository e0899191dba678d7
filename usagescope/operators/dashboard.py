"""The executive dashboard as one long table: (panel, item, metric, value)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagescope import DORMANCY_DAYS, REPORTING_DATE
from usagescope.operators.activity import average_session, monthly_active_users
from usagescope.operators.features import feature_adoption_rate, feature_popularity
from usagescope.operators.retention import dormant_count
from usagescope.operators.value import revenue_by_segment, top_value_customers


def _panel(df: DataFrame, panel: str, item: Column | str, metrics: list[str]) -> DataFrame:
    item_col = F.lit(item) if isinstance(item, str) else item
    # All metrics of a row come from one pass over it.
    cells = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
    return df.select(F.lit(panel).alias("panel"), item_col.cast("string").alias("item"), F.inline(cells))


def executive_dashboard(
    customers: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    uses: DataFrame,
    as_of: str = REPORTING_DATE,
    days: int = DORMANCY_DAYS,
) -> DataFrame:
    """Seven panels: monthly actives, revenue by province, feature uses, dormant count, top-value
    customers, mean session and feature adoption. One-row panels use the item 'all'."""
    panels = [
        _panel(monthly_active_users(logins), "active_users_by_month", F.col("month"), ["active_users"]),
        _panel(
            revenue_by_segment(transactions, customers, "province"),
            "revenue_by_province",
            F.col("province"),
            ["total_revenue", "transaction_count"],
        ),
        _panel(feature_popularity(uses), "top_features", F.col("feature_name"), ["uses"]),
        _panel(dormant_count(customers, logins, as_of, days), "dormant_users", "all", ["dormant_customers"]),
        _panel(top_value_customers(transactions), "high_value_customers", F.col("customer_id"), ["total_value"]),
        _panel(average_session(logins), "average_session", "all", ["avg_session_minutes"]),
        _panel(
            feature_adoption_rate(uses, customers),
            "feature_adoption",
            F.col("feature_name"),
            ["customers_used", "adoption_pct"],
        ),
    ]
    return reduce(lambda a, b: a.unionByName(b), panels)
