"""Whole jobs and signals against the analyses that they are made of, and against planted customers."""

import datetime as dt
import json

from pyspark.sql import functions as F

from usagescope.operators import retention
from usagescope.plans import queries
from usagescope.sources import read_bank_tables, typed_customers, typed_logins
from usagescope.sources.snapshot import cut_back


def test_dormancy_of_a_snapshot_equals_the_history_of_month_ends(spark, sf001):
    past = cut_back(read_bank_tables(spark, sf001), "2026-03-31")
    count = retention.dormant_count(typed_customers(past.customers), typed_logins(past.logins), "2026-03-31").first()[0]
    history = [r for r in queries.monthly_dormancy_snapshots(spark, sf001).collect() if any(str(v) in ("2026-03-31", "2026-03") for v in r)]
    assert len(history) == 1 and count in tuple(history[0])


def test_snapshot_lists_the_rows_that_it_stored(spark, sf001):
    rows = queries.historical_snapshot(spark, sf001)
    raw = read_bank_tables(spark, sf001)
    day = F.to_date("day")
    assert rows.where(day.isNull() | (day > "2026-03-31")).count() == 0
    kept = {r["table"]: r["count"] for r in rows.groupBy("table").count().collect()}
    assert kept == {name: df.count() for name, df in cut_back(raw, "2026-03-31").by_name().items()}
    assert rows.groupBy("table", "row_id").count().where("count > 1").count() == 0


def test_amount_percentiles_have_the_ranks_that_they_claim(spark, sf001):
    t = queries.typed_tables(spark, sf001)
    amounts = {}
    for r in t.transactions.where("amount is not null").join(t.customers, "customer_id").select("account_type", "amount").collect():
        amounts.setdefault(r.account_type, []).append(r.amount)
    for r in queries.approx_amount_percentiles(spark, sf001).collect():
        own = amounts[r.account_type]
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            below, up_to = sum(a < value for a in own), sum(a <= value for a in own)
            slack = 2 + len(own) / 1000
            assert below - slack <= share * len(own) <= up_to + slack
