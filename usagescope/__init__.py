"""usagescope: customer-behaviour analytics for a mobile banking app, built on Spark DataFrames.

Every operator is a function from DataFrames to a DataFrame made of built-in Spark expressions, so
the same code runs on a laptop and on a cluster. See README.md for the module map.
"""

REPORTING_DATE = "2026-06-30"
DORMANCY_DAYS = 60

__all__ = ["REPORTING_DATE", "DORMANCY_DAYS"]
