"""Jobs that write tables: repairs, extracts, activity per customer and day, and the merged login rollup."""

import datetime as dt
from decimal import Decimal
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from usagescope.operators.retention import retention_test_readout
from usagescope.sources import read_bank_tables, repair, replace_table
from usagescope.sources.customer_days import merge_customer_days, read_customer_days
from usagescope.sources.extract import pseudonymised_extract
from usagescope.sources.repair import clean_stored_values

LOGINS = "login_id long, customer_id long, login_date date, session_minutes int"
TRANSACTIONS = "transaction_id long, customer_id long, transaction_date date, amount decimal(18,2)"
USES = "usage_id long, customer_id long, feature_name string, usage_date date"
MAY, JUNE = dt.date(2026, 5, 31), dt.date(2026, 6, 1)


@pytest.fixture
def bank(spark, tmp_path):
    """A folder with small made-up tables that hold misspelt names, odd dates, orphans and repeated rows."""
    people = [(i, 34, "F", "KZN", "Standard", "2026-01-01") for i in range(1, 6)]
    people += [(6, 34, "F", " k  zn", "Standard", "05/03/2026"), (7, None, None, "free \t STATE\n", None, "05-03-2026")]
    tables = {
        "customers": (people, "customer_id long, age int, gender string, province string, account_type string, signup_date string"),
        "login_activity": (
            [(1, 1, "2026/02/30", 5), (1, 1, "2026/02/30", 5), (2, 7, "2026/03/05", 5), (3, 99, None, 1)],
            "login_id long, customer_id long, login_date string, session_minutes int",
        ),
        "transactions": ([(1, 2, " 2026-03-05", 1.5)], "transaction_id long, customer_id long, transaction_date string, amount double"),
        "feature_usage": (
            [(1, 3, "pay bills", "2026-01-02"), (2, 6, "Pay Bills", "2026-01-02")],
            "usage_id long, customer_id long, feature_name string, usage_date string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "raw" / f"{name}.parquet"))
    return str(tmp_path / "raw")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repair_reports_and_writes_changes(spark, bank, tmp_path):
    changes = _rows(clean_stored_values(spark, bank, str(tmp_path / "clean")))
    assert changes == sorted(
        [
            ("customers", "province", " k  zn", None, 1),
            ("customers", "province", "free \t STATE\n", "Free State", 1),
            ("customers", "signup_date", "05/03/2026", None, 1),
            ("customers", "signup_date", "05-03-2026", "2026-03-05", 1),
            ("login_activity", "login_date", "2026/02/30", None, 2),
            ("login_activity", "login_date", "2026/03/05", "2026-03-05", 1),
            ("transactions", "transaction_date", " 2026-03-05", "2026-03-05", 1),
            ("feature_usage", "feature_name", "pay bills", "Pay Bills", 1),
        ],
        key=repr,
    )
    clean = read_bank_tables(spark, str(tmp_path / "clean"))
    assert _rows(clean.customers.where("customer_id > 5").select("province", "signup_date")) == [(" k  zn", None), ("Free State", "2026-03-05")]
    assert _rows(clean.logins.select("login_id", "login_date")) == [(1, None), (1, None), (2, "2026-03-05"), (3, None)]


def test_repair_reads_odd_dates_and_names(spark):
    dates = {
        "2026-03-05": "2026-03-05", "0000-01-01": "0000-01-01", "2026-03-5 ": None, "2026-03-5T": None, "2026-02-30": None, "+10000-01-01": None,
        "10000-01-01": None, "2026-03-05\n": "2026-03-05", "30-02-2026": None, "2026-03": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(d,) for d in dates], "text string")
    assert {r["text"]: r["clean"] for r in rows.select("text", repair.clean_date("text").alias("clean")).collect()} == dates
    names = {"KZN": "KZN", "kzn ": "KZN", "K ZN": None, "Free  State": "Free State", "": None, None: None}
    rows = spark.createDataFrame([(n,) for n in names], "text string")
    assert {r["text"]: r["clean"] for r in rows.select("text", repair.clean_name("text", repair.PROVINCES).alias("clean")).collect()} == names


def test_repair_takes_only_odd_values_apart(spark, monkeypatch):
    def fail(*_):
        return F.raise_error(F.lit("taken apart"))

    monkeypatch.setattr(repair, "iso_day", fail)
    monkeypatch.setattr(repair.F, "try_element_at", fail)
    rows = spark.createDataFrame([("2026-03-05", "KZN"), ("0999-12-31", "Free State")], "day string, province string")
    clean = rows.select(repair.clean_date("day"), repair.clean_name("province", repair.PROVINCES))
    assert _rows(clean) == _rows(rows)
    with pytest.raises(Exception, match="taken apart"):
        rows.select(repair.clean_name(F.lower("province"), repair.PROVINCES)).collect()


def test_extract_holds_rare_profiles_back(spark, bank, tmp_path):
    target = str(tmp_path / "extract")
    people = pseudonymised_extract(spark, bank, target, k=5)
    assert people.count() == 5 and "customer_id" not in people.columns
    keys = {r["customer_key"] for r in people.collect()}
    events = {t: spark.read.parquet(f"{target}/{t}.parquet") for t in ("login_activity", "transactions", "feature_usage")}
    assert {t: e.count() for t, e in events.items()} == {"login_activity": 1, "transactions": 1, "feature_usage": 1}
    for rows in events.values():
        assert "customer_id" not in rows.columns and {r["customer_key"] for r in rows.collect()} <= keys


def test_extract_keeps_the_events_of_a_customer_together(spark, tmp_path):
    source, target = str(tmp_path / "raw"), str(tmp_path / "extract")
    rows = spark.range(2000)
    tables = {
        "customers": spark.range(20).selectExpr("id as customer_id", "34 as age", "'F' as gender", "'KZN' as province", "'Gold' as account_type", "'2026-01-01' as signup_date"),
        "login_activity": rows.selectExpr("id as login_id", "id % 20 as customer_id", "'2026-03-05' as login_date", "5 as session_minutes"),
        "transactions": rows.selectExpr("id as transaction_id", "id % 20 as customer_id", "'2026-03-05' as transaction_date", "1.5D as amount"),
        "feature_usage": rows.union(rows).selectExpr("id as usage_id", "id % 20 as customer_id", "'Pay Bills' as feature_name", "'2026-03-05' as usage_date"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{source}/{name}.parquet")
    pseudonymised_extract(spark, source, target)
    for name in ("login_activity", "transactions", "feature_usage"):
        files = [pq.read_table(f)["customer_key"].to_pylist() for f in (tmp_path / "extract" / f"{name}.parquet").glob("*.parquet")]
        assert sum(map(len, files)) == 2000
        assert all(len([*groupby(keys)]) == len({*keys}) for keys in files)


def test_customer_days_do_not_depend_on_batches(spark, tmp_path):
    logins = [(1, 1, MAY, 5), (2, 1, MAY, None), (3, 1, JUNE, None), (4, None, MAY, 3), (5, 1, None, 3)]
    paid = [(1, 1, JUNE, Decimal("2.50")), (2, 2, MAY, None)]
    uses = [(1, 1, "Pay Bills", MAY), (2, 1, "Pay Bills", MAY), (3, 1, None, MAY), (4, 1, "Loans", MAY)]
    want = [
        (1, MAY, 2, 5, 0, None, 4, 2),
        (1, JUNE, 1, None, 1, Decimal("2.50"), 0, 0),
        (2, MAY, 0, None, 1, None, 0, 0),
    ]

    def merge(root, batch, a, b, c):
        merge_customer_days(root, batch, spark.createDataFrame(a, LOGINS), spark.createDataFrame(b, TRANSACTIONS), spark.createDataFrame(c, USES))

    root = str(tmp_path / "days")
    merge(root, 1, [], [], [])
    assert read_customer_days(spark, root).count() == 0
    merge(root, 2, logins[:2], paid[:1], uses[1:3])
    # Late events of a month that is stored already, and some that came before.
    merge(root, 3, logins[1:], paid, uses)
    assert _rows(read_customer_days(spark, root)) == sorted(want, key=repr)
    merge(root, 2, logins[:2], paid[:1], uses[1:3])
    assert _rows(read_customer_days(spark, root)) == sorted(want, key=repr)


def test_customer_days_leave_a_batch_sent_again_as_it_is(spark, tmp_path):
    root, none = str(tmp_path / "days"), (spark.createDataFrame([], TRANSACTIONS), spark.createDataFrame([], USES))

    def files():
        return sorted(map(str, (tmp_path / "days").rglob("*.parquet")))

    first = [(1, 1, MAY, 5), (2, 1, MAY, 6)]
    merge_customer_days(root, 1, spark.createDataFrame(first, LOGINS), *none)
    stored = files()
    merge_customer_days(root, 1, spark.createDataFrame(first[::-1], LOGINS), *none)
    assert files() == stored
    # One event more makes it another batch, which takes the place of the first.
    merge_customer_days(root, 1, spark.createDataFrame([*first, (3, 1, MAY, 7)], LOGINS), *none)
    assert _rows(read_customer_days(spark, root)) == [(1, MAY, 3, 18, 0, None, 0, 0)]


def test_customer_days_read_a_new_batch_once(spark, tmp_path):
    root, none = str(tmp_path / "days"), (spark.createDataFrame([], TRANSACTIONS), spark.createDataFrame([], USES))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    logins = spark.createDataFrame([(1, 1, MAY, 5), (2, None, MAY, 5), (3, 1, None, 5), (4, 1, JUNE, None)], LOGINS)
    merge_customer_days(root, 1, logins.mapInArrow(counted, LOGINS), *none)
    assert read.value == 4
    # Only the newest files of a month are read.
    merge_customer_days(root, 2, logins.where("login_id = 4"), *none)
    days = read_customer_days(spark, root)
    assert sorted("/".join(f.split("/")[-3:-1]) for f in days.inputFiles()) == ["batch=1/month=24317", "batch=2/month=24318"]
    assert _rows(days) == [(1, MAY, 1, 5, 0, None, 0, 0), (1, JUNE, 1, None, 0, None, 0, 0)]


def test_a_failed_load_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="no more"):
        replace_table(spark.range(5).selectExpr("if(id = 4, raise_error('no more'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 3
    replace_table(spark.read.parquet(path).where("id > 0"), path)
    assert _rows(spark.read.parquet(path)) == [(1,), (2,)]


def test_readout_compares_cells(spark):
    logins = spark.createDataFrame([(1, 1, JUNE, 1), (2, 1, JUNE, 1), (3, 3, JUNE, 1), (4, 4, MAY, 1)], LOGINS)
    campaign = spark.createDataFrame([(1, "treatment"), (2, "control"), (3, "control"), (4, "control"), (5, "control")], "customer_id long, cell string")
    held_back, treated = _rows(retention_test_readout(campaign, logins, "2026-05-31", "2026-06-30"))
    assert held_back == ("control", 4, 1, 0.25, None, None)
    assert treated == ("treatment", 1, 1, 1.0, 0.75, pytest.approx((0.25 * 0.75 / 4) ** 0.5))
    alone = retention_test_readout(campaign.where("cell = 'treatment'"), logins, "2026-05-31", "2026-06-30")
    assert _rows(alone) == [("treatment", 1, 1, 1.0, None, None)]
