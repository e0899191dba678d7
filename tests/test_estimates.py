"""Estimates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from usagescope.plans import queries
from usagescope.sources import read_bank_tables


def test_approx_feature_reach(spark, sf001):
    from usagescope.functions import month_label
    from usagescope.sources import typed_uses

    uses = typed_uses(read_bank_tables(spark, sf001).uses)
    exact = {
        (r["month"], r["feature_name"]): r["users"]
        for r in uses.groupBy(month_label("usage_date").alias("month"), "feature_name")
        .agg(F.count_distinct("customer_id").alias("users"))
        .collect()
    }
    approx = {(r["month"], r["feature_name"]): r["users"] for r in queries.approx_feature_reach(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - 0.01 * n <= target + 1 and target - 0.01 * n <= hi


def test_approx_session_quantiles_rank_error(spark, sf001):
    from usagescope.sources import typed_customers, typed_logins

    t = read_bank_tables(spark, sf001)
    logins = typed_logins(t.logins).dropDuplicates(["login_id"]).where("session_minutes is not null")
    joined = logins.join(typed_customers(t.customers).select("customer_id", "province"), "customer_id")
    groups = {}
    for r in joined.select("province", "session_minutes").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in queries.approx_session_quantiles(spark, sf001).collect():
        vals = groups[r["province"]]
        for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert r[c] in vals
            assert _rank_ok(vals, r[c], q)
