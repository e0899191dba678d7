"""Small hand-made tables with the awkward cases, checked against results worked out by hand.

All rows are made up for the test. Reporting date 2026-06-30, dormancy threshold 60 days.
"""

import datetime as dt
from decimal import Decimal

import pytest

from usagescope.operators import features, retention
from usagescope.sources import BankTables, typed_customers, typed_logins, typed_transactions, typed_uses

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    customers = spark.createDataFrame(
        [
            (1, 30, "Female", "North", "Premium", "2026-01-01"),  # regular user
            (2, 41, "Male", "North", "Standard", "2026-01-10"),  # no transactions
            (3, 25, "Female", "South", "Standard", " 2026-02-01 "),  # no feature use, padded date
            (4, 58, "Male", "South", "Premium", "2026-02-15"),  # never logged in
            (5, 36, "Female", "West", "Standard", "2026-03-01"),  # only an undated login
            (6, 47, "Male", "West", "Standard", "2026-03-20"),  # only null measures
        ],
        "customer_id long, age int, gender string, province string, account_type string, signup_date string",
    )
    logins = spark.createDataFrame(
        [
            (1, 1, "2026-01-05", 10),
            (2, 1, "2026-06-30", 20),
            (3, 1, "2026-06-30", 30),
            (3, 1, "2026-06-30", 30),  # the same login delivered twice
            (4, 2, "2026-05-01", 5),  # exactly 60 days before the reporting date
            (5, 3, "2026-04-30", 8),  # 61 days
            (6, 5, "N/A", 8),  # unreadable date
            (7, 6, "2026-07-02", None),  # after the reporting date
            (8, 99, "2026-06-01", 3),  # orphan
        ],
        "login_id long, customer_id long, login_date string, session_minutes int",
    )
    transactions = spark.createDataFrame(
        [
            (1, 1, "2026-01-05", 100.10),
            (2, 1, "2026-06-30", 199.90),
            (3, 3, "2026-04-30", 300.00),
            (4, 99, "2026-06-01", 50.00),
            (5, 6, "2026-07-02", None),
        ],
        "transaction_id long, customer_id long, transaction_date string, amount double",
    )
    uses = spark.createDataFrame(
        [
            (1, 1, "Transfer Money", "2026-06-30"),
            (2, 1, "Investments", "2026-06-30"),
            (3, 1, "Investments", "2026-01-05"),
            (4, 2, "Pay Bills", "2026-05-01"),
            (5, 2, None, "2026-05-01"),
            (6, 2, "Transfer Money", "2026-05-01"),
            (7, 6, "Investments", "2026-03-19"),
            (8, 99, "Transfer Money", "2026-06-01"),
            (9, 1, "Investments", "2026-06-30"),
        ],
        "usage_id long, customer_id long, feature_name string, usage_date string",
    )
    return BankTables(
        typed_customers(customers), typed_logins(logins), typed_transactions(transactions), typed_uses(uses)
    )


def rows(df, *cols):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


def ordered(df, *keys):
    return sorted(rows(df), key=lambda r: tuple((v is not None, v) for v in r[: len(keys) or None]))


def test_feature_popularity(t):
    assert sorted(rows(features.feature_popularity(t.uses)), key=str) == sorted(
        [("Investments", 4), ("Transfer Money", 3), (None, 1), ("Pay Bills", 1)], key=str
    )


def test_feature_transitions(t):
    got = rows(features.feature_transitions(t.uses, k=10))
    assert got == [(None, "Transfer Money", 1), ("Investments", "Investments", 1), ("Transfer Money", "Investments", 1)]


def test_dormant_customers_and_count(t):
    got = sorted(rows(retention.dormant_customers(t.customers, t.logins)))
    assert got == [(3, "South", "Standard", D(2026, 4, 30), 61), (4, "South", "Premium", None, None), (5, "West", "Standard", None, None)]
    assert rows(retention.dormant_count(t.customers, t.logins)) == [(3,)]


def test_time_to_adopt_and_summary(t):
    got = sorted(rows(features.time_to_adopt(t.customers, t.uses)))
    assert got == [(1, D(2026, 1, 1), D(2026, 1, 5), 4), (6, D(2026, 3, 20), D(2026, 3, 19), -1)]
    assert rows(features.adoption_summary(t.customers, t.uses)) == [(1.5, 2, 6)]


def test_customer_status(t):
    got = sorted(rows(retention.customer_status(t.customers, t.logins)))
    assert got == [(1, "Active"), (2, "Active"), (3, "Dormant"), (5, "Active"), (6, "Active")]


def test_churn_comparison(t):
    got = sorted(rows(retention.churn_comparison(t.customers, t.logins, t.transactions, t.uses)))
    assert got == [("Active", 4, 1.5, 11.0, 0.8, 2.0), ("Dormant", 1, 1.0, 8.0, 1.0, 0.0)]


def test_feature_adoption_rate(t):
    got = sorted(rows(features.feature_adoption_rate(t.uses, t.customers)), key=str)
    assert got == sorted(
        [("Transfer Money", 3, 50.0), ("Investments", 2, 33.3), (None, 1, 16.7), ("Pay Bills", 1, 16.7)], key=str
    )
