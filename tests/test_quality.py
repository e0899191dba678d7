"""Checks find faults planted in small made-up tables and nothing in clean ones."""

from usagescope.operators import quality
from usagescope.sources import typed_customers, typed_logins, typed_uses


def _tables(spark):
    customers = spark.createDataFrame(
        [(1, 30, "F", "North", "Standard", "2026-01-01"), (2, 40, "M", "South", "Premium", "2026/01/02"),
         (2, 40, "M", "South", "Premium", "2026/01/02"), (None, 1, "M", "x", "y", "junk")],
        "customer_id long, age int, gender string, province string, account_type string, signup_date string",
    )
    logins = spark.createDataFrame(
        [(1, 1, "2026-01-05", 3), (1, 1, "2026-01-05", 3), (2, 7, "2026-02-30", 4), (3, 7, "2026-07-09", 5)],
        "login_id long, customer_id long, login_date string, session_minutes int",
    )
    transactions = spark.createDataFrame(
        [(1, 1, " 2026-01-05 ", 1.0), (2, None, "", 2.0)],
        "transaction_id long, customer_id long, transaction_date string, amount double",
    )
    uses = spark.createDataFrame(
        [(1, 1, "Pay Bills", "2025-12-31"), (2, 1, "Pay Bills", "2026-01-06"), (3, 1, "Pay Bills", "2026-01-05")],
        "usage_id long, customer_id long, feature_name string, usage_date string",
    )
    return {"customers": customers, "login_activity": logins, "transactions": transactions, "feature_usage": uses}


def test_primary_key_violations(spark):
    got = sorted(repr(tuple(r)) for r in quality.primary_key_violations(_tables(spark)).collect())
    assert got == sorted(repr(x) for x in [("customers", 2, 2), ("customers", None, 1), ("login_activity", 1, 2)])


def test_orphans(spark):
    t = _tables(spark)
    got = sorted(tuple(r) for r in quality.orphan_events(t.pop("customers"), t).collect())
    assert got == [("login_activity", 7, 2)]


def test_quarantine(spark):
    got = sorted((tuple(r) for r in quality.quarantine_bad_dates(_tables(spark)).collect()), key=repr)
    assert [g for g in got if g[1] is not None] == [
        ("customers", 2, "2026/01/02"),
        ("customers", 2, "2026/01/02"),
        ("login_activity", 2, "2026-02-30"),
        ("transactions", 2, ""),
    ]
    rows = [r for r in quality.quarantine_bad_dates(_tables(spark)).collect() if r["row_id"] is None]
    assert rows[0]["raw_value"] == "junk"


def test_usage_before_signup_and_without_login(spark):
    t = _tables(spark)
    c, l, u = typed_customers(t["customers"]), typed_logins(t["login_activity"]), typed_uses(t["feature_usage"])
    assert [r["usage_id"] for r in quality.usage_before_signup(c, u).collect()] == [1]
    assert sorted(r["usage_id"] for r in quality.uses_without_login(u, l).collect()) == [1, 2]


def test_events_after_reporting_date(spark):
    t = _tables(spark)
    got = quality.events_after_reporting_date({"login_activity": typed_logins(t["login_activity"])}).collect()
    assert [(r["table"], r["event_id"]) for r in got] == [("login_activity", 3)]


def test_quarantine_job_stores_rows_apart(spark, sf001, tmp_path):
    from usagescope.sources import read_bank_tables
    from usagescope.sources.load import quarantine_bad_dates as job

    target = str(tmp_path / "held")
    held = job(spark, sf001, target)
    raw = read_bank_tables(spark, sf001).by_name()
    stored = {r["table"]: r["count"] for r in held.groupBy("table").count().collect()}
    for name, df in raw.items():
        clean = spark.read.parquet(f"{target}/clean/{name}.parquet").count()
        assert clean + stored.get(name, 0) == df.count()
    assert held.count() == quality.quarantine_bad_dates(raw).count()
