"""One function per analysis, taking (spark, root): `root` holds customers.parquet,
login_activity.parquet, transactions.parquet and feature_usage.parquet as the source system stores
them. Each reads the raw tables, types them, and applies the operator with its default parameters.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from usagescope.operators import approx, dashboard, features, lifetimes, patterns, quality, removal, retention, sampling, steps
from usagescope.sources import load
from usagescope.sources import extract, repair
from usagescope.sources.snapshot import write_snapshot
from usagescope.sources.storage import shared_dir
from usagescope.sources.tables import read_session_steps
from usagescope.sources import (
    BankTables,
    conform_customers as _conform_customers,
    conform_feature_usage as _conform_feature_usage,
    conform_login_activity as _conform_login_activity,
    conform_transactions as _conform_transactions,
    read_bank_tables,
    typed_customers,
    typed_logins,
    typed_transactions,
    typed_uses,
)


def typed_tables(spark: SparkSession, root: str) -> BankTables:
    raw = read_bank_tables(spark, root)
    return BankTables(
        customers=typed_customers(raw.customers),
        logins=typed_logins(raw.logins),
        transactions=typed_transactions(raw.transactions),
        uses=typed_uses(raw.uses),
    )


# Activity


# Features and journeys


def feature_popularity(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_popularity(typed_tables(spark, root).uses)


def monthly_feature_popularity(spark: SparkSession, root: str) -> DataFrame:
    return features.monthly_feature_popularity(typed_tables(spark, root).uses)


def feature_adoption_rate(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return features.feature_adoption_rate(t.uses, t.customers)


def time_to_adopt_investments(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return features.time_to_adopt(t.customers, t.uses, "Investments")


def time_to_adopt_each_feature(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return features.time_to_adopt_each_feature(t.customers, t.uses)


def adoption_summary(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return features.adoption_summary(t.customers, t.uses, "Investments")


def first_feature_after_signup(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return features.first_feature_after_signup(t.customers, t.uses)


def feature_day_sets(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_day_sets(typed_tables(spark, root).uses)


def feature_co_usage(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_co_usage(typed_tables(spark, root).uses)


def feature_transitions(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_transitions(typed_tables(spark, root).uses)


def three_step_journeys(spark: SparkSession, root: str) -> DataFrame:
    return features.three_step_journeys(typed_tables(spark, root).uses)


def feature_transition_stationary(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_transition_stationary(typed_tables(spark, root).uses)


# Retention and dormancy


def dormant_customers(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.dormant_customers(t.customers, t.logins)


def dormant_count(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.dormant_count(t.customers, t.logins)


def customer_status(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.customer_status(t.customers, t.logins)


def churn_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.churn_comparison(t.customers, t.logins, t.transactions, t.uses)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.customer_profile(t.customers, t.logins, t.transactions, t.uses)


def monthly_dormancy_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.monthly_dormancy_snapshots(t.customers, t.logins)


def churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.churn_by_month(t.customers, t.logins)


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.signup_cohort_retention(t.customers, t.logins)


def login_streaks(spark: SparkSession, root: str) -> DataFrame:
    return retention.login_streaks(typed_tables(spark, root).logins)


def login_gaps(spark: SparkSession, root: str) -> DataFrame:
    return retention.login_gaps(typed_tables(spark, root).logins)


def reactivated_customers(spark: SparkSession, root: str) -> DataFrame:
    return retention.reactivated_customers(typed_tables(spark, root).logins)


def active_without_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.active_without_transactions(t.customers, t.logins, t.transactions)


def time_to_first_transaction(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.time_to_first_transaction(t.customers, t.transactions)


# Value


def executive_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return dashboard.executive_dashboard(t.customers, t.logins, t.transactions, t.uses)


# Typed tables and checks


def conform_customers(spark: SparkSession, root: str) -> DataFrame:
    return _conform_customers(read_bank_tables(spark, root).customers)


def conform_login_activity(spark: SparkSession, root: str) -> DataFrame:
    return _conform_login_activity(read_bank_tables(spark, root).logins)


def conform_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _conform_transactions(read_bank_tables(spark, root).transactions)


def conform_feature_usage(spark: SparkSession, root: str) -> DataFrame:
    return _conform_feature_usage(read_bank_tables(spark, root).uses)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(read_bank_tables(spark, root).by_name())


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_key_violations(read_bank_tables(spark, root).by_name())


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    raw = read_bank_tables(spark, root).by_name()
    customers = raw.pop("customers")
    return quality.orphan_events(customers, raw)


def quarantine_bad_dates(spark: SparkSession, root: str) -> DataFrame:
    """Hold back rows with unreadable dates: clean and quarantined rows are stored apart."""
    return load.quarantine_bad_dates(spark, root, shared_dir(spark, "quarantine"))


def events_after_reporting_date(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root).by_name()
    t.pop("customers")
    return quality.events_after_reporting_date(t)


def usage_before_signup(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return quality.usage_before_signup(t.customers, t.uses)


def uses_without_login(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return quality.uses_without_login(t.uses, t.logins)


# Sampling and assignment


def split_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return sampling.split_cohorts(read_bank_tables(spark, root).customers, "customer_id")


def sample_logins_fraction(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_fraction(read_bank_tables(spark, root).logins, "login_id", 0.45)


def sample_logins_exact(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_exact(read_bank_tables(spark, root).logins, "login_id", 0.6)


def sample_uses_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_per_group(read_bank_tables(spark, root).uses, "customer_id", "usage_id", 2)


def assign_test_cells(spark: SparkSession, root: str) -> DataFrame:
    return sampling.assign_weighted(read_bank_tables(spark, root).customers, "customer_id")


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    return sampling.assign_row_ids(read_bank_tables(spark, root).uses, "usage_id", 1)


# Estimates


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_users(typed_tables(spark, root).logins)


def approx_feature_reach(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_feature_reach(typed_tables(spark, root).uses)


def approx_session_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return approx.approx_session_quantiles(t.logins, t.customers, "province")


def approx_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return approx.approx_amount_percentiles(t.transactions, t.customers, "account_type")


# Whole jobs


# Models and signals


# Onboarding and engagement views


def onboarding_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return retention.onboarding_funnel(t.customers, t.logins, t.uses, t.transactions)


def feature_retention_lift(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return features.feature_retention_lift(t.customers, t.logins, t.uses)


# Sessions and lifetimes


def session_journeys(spark: SparkSession, root: str) -> DataFrame:
    return steps.session_journeys(read_session_steps(spark, root))


def feature_drop_off(spark: SparkSession, root: str) -> DataFrame:
    return steps.feature_drop_off(read_session_steps(spark, root), typed_tables(spark, root).logins)


def revenue_by_feature(spark: SparkSession, root: str) -> DataFrame:
    return steps.revenue_by_feature(read_session_steps(spark, root), typed_tables(spark, root).transactions)


def frequent_session_patterns(spark: SparkSession, root: str) -> DataFrame:
    return patterns.frequent_session_patterns(read_session_steps(spark, root))


def feature_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    return removal.feature_removal_effect(read_session_steps(spark, root))


def transaction_login_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return steps.transaction_login_lookup(t.transactions, t.logins, read_session_steps(spark, root))


def customer_change_points(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return lifetimes.customer_change_points(t.customers, t.logins)


def active_customer_flow(spark: SparkSession, root: str) -> DataFrame:
    return lifetimes.active_customer_flow(typed_tables(spark, root).logins)


def lapse_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    t = typed_tables(spark, root)
    return lifetimes.lapse_survival_curve(t.customers, t.logins)


def reach_of_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Store a sketch per feature and month in a new shared folder, and answer every period from these."""
    stored = shared_dir(spark, "feature-reach")
    approx.summarise_feature_reach(typed_tables(spark, root).uses).write.parquet(stored)
    return approx.reach_of_any_period(spark.read.parquet(stored))


def historical_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The tables as of 2026-03-31, stored in a new shared folder; returns the rows that they hold."""
    return write_snapshot(spark, root, shared_dir(spark, "snapshot"))


def clean_stored_values(spark: SparkSession, root: str) -> DataFrame:
    """Store repaired copies of the tables in a new shared folder; returns the values that were changed."""
    return repair.clean_stored_values(spark, root, shared_dir(spark, "repaired"))


def pseudonymised_extract(spark: SparkSession, root: str) -> DataFrame:
    """Store an extract for outside analysts in a new shared folder; returns its customers."""
    return extract.pseudonymised_extract(spark, root, shared_dir(spark, "extract"))
