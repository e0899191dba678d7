"""Typing and de-duplication of the raw tables.

`typed_*` only parses columns (a narrow projection, no shuffle); analyses start from these and drop
repeated deliveries themselves where the result depends on it. `conform_*` is the stored form: typed,
and for logins and feature uses one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from usagescope.functions import iso_day, to_cents


def typed_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        "age",
        "gender",
        "province",
        "account_type",
        iso_day("signup_date").alias("signup_date"),
    )


def typed_logins(logins: DataFrame) -> DataFrame:
    return logins.select(
        "login_id",
        "customer_id",
        iso_day("login_date").alias("login_date"),
        "session_minutes",
    )


def typed_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "transaction_id",
        "customer_id",
        iso_day("transaction_date").alias("transaction_date"),
        to_cents("amount").alias("amount"),
    )


def typed_uses(uses: DataFrame) -> DataFrame:
    return uses.select(
        "usage_id",
        "customer_id",
        "feature_name",
        iso_day("usage_date").alias("usage_date"),
    )


def unique_logins(logins: DataFrame) -> DataFrame:
    """One row per login_id. A repeated login_id is a full copy, so any copy serves.

    Few ids repeat, so rows are shuffled before copies are dropped: otherwise each task would also hold all that it reads.
    """
    return logins.repartition("login_id").dropDuplicates(["login_id"])


def unique_uses(uses: DataFrame) -> DataFrame:
    """One row per usage_id. A repeated usage_id is a full copy, so any copy serves. Rows are shuffled first, as logins are."""
    return uses.repartition("usage_id").dropDuplicates(["usage_id"])


def conform_customers(customers: DataFrame) -> DataFrame:
    """Declared types; one row per input row (customer_id is unique at the source)."""
    return typed_customers(customers)


def conform_login_activity(logins: DataFrame) -> DataFrame:
    return unique_logins(typed_logins(logins))


def conform_transactions(transactions: DataFrame) -> DataFrame:
    """Declared types; one row per input row (transaction_id is unique at the source)."""
    return typed_transactions(transactions)


def conform_feature_usage(uses: DataFrame) -> DataFrame:
    return unique_uses(typed_uses(uses))

