"""Sampling and assignment: exact sizes, stability under repartitioning, and the draw itself."""

import hashlib

from pyspark.sql import functions as F

from usagescope.functions import unit_draw
from usagescope.plans import queries
from usagescope.sources import read_bank_tables


def _draw(seed, salt, key):
    return int(hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()[:13], 16) / 2**52


def test_unit_draw_matches_md5(spark):
    got = spark.range(50).select("id", unit_draw(42, "x", "id").alias("u")).collect()
    assert all(abs(r["u"] - _draw(42, "x", r["id"])) == 0 for r in got)


def test_split_cohorts_sizes_and_stability(spark, sf001):
    customers = read_bank_tables(spark, sf001).customers
    from usagescope.operators.sampling import split_cohorts

    a = {r["customer_id"]: r["cohort"] for r in split_cohorts(customers, "customer_id").collect()}
    b = {r["customer_id"]: r["cohort"] for r in split_cohorts(customers.repartition(13), "customer_id").collect()}
    assert a == b
    counts = {c: list(a.values()).count(c) for c in set(a.values())}
    assert counts["never_engaged"] == 12 and counts["dormant"] == 12
    assert counts["regular"] == customers.count() - 24
    ranked = sorted(a, key=lambda k: (_draw(42, "split_cohorts", k), k))
    assert {a[k] for k in ranked[:12]} == {"never_engaged"}


def test_sample_exact_size(spark, sf001):
    logins = read_bank_tables(spark, sf001).logins
    n = logins.select("login_id").distinct().count()
    kept = queries.sample_logins_exact(spark, sf001)
    assert kept.count() == int(n * 0.6)
    assert kept.select("login_id").distinct().count() == kept.count()


def test_sample_per_group_caps_the_hot_account(spark, sf001):
    kept = queries.sample_uses_per_customer(spark, sf001)
    per = kept.groupBy("customer_id").count()
    assert per.agg(F.max("count")).first()[0] <= 2
    raw = read_bank_tables(spark, sf001).uses
    groups = raw.select("customer_id").distinct().count()
    small = raw.dropDuplicates(["usage_id"]).groupBy("customer_id").count().where("count < 2")
    expected = 2 * groups - small.count()
    assert kept.count() == expected


def test_assign_row_ids_gap_free(spark, sf001):
    ids = queries.assign_row_ids(spark, sf001)
    n = ids.count()
    stats = ids.agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id")).first()
    assert tuple(stats) == (1, n, n)


def test_test_cells_roughly_weighted(spark, sf001):
    cells = queries.assign_test_cells(spark, sf001).groupBy("cell").count().collect()
    share = {r["cell"]: r["count"] for r in cells}
    total = sum(share.values())
    assert abs(share["control"] / total - 0.7) < 0.05
