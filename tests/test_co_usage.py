"""Feature co-usage and day sets equal brute-force counts over each customer-day's set of names."""

import datetime as dt
from collections import Counter
from itertools import combinations

from usagescope.operators.features import feature_co_usage, feature_day_sets

D1 = dt.date(2026, 1, 5)
D2 = dt.date(2026, 1, 6)

# Made-up uses: repeats on one day, a day with a single feature, null keys and names differing only in
# case, and a busy account with many days sharing the same set of features.
ROWS = [
    (1, D1, "Transfers"),
    (1, D1, "Transfers"),
    (1, D1, "Bill Payments"),
    (1, D1, "Investments"),
    (1, D2, "Transfers"),
    (2, D1, "transfers"),
    (2, D1, "Transfers"),
    (2, D1, None),
    (None, D1, "Investments"),
    (3, None, "Investments"),
    (3, None, "Transfers"),
    (4, D2, "Loans"),
    (4, D2, "Bill Payments"),
    (4, D2, "Loans"),
] + [(9, D1 + dt.timedelta(days=i), f) for i in range(40) for f in ("Loans", "Transfers", "Investments")]


def day_sets(rows):
    sets = {}
    for cust, day, name in rows:
        if cust is None or day is None or name is None:
            continue
        sets.setdefault((cust, day), set()).add(name)
    return [sorted(names, key=lambda s: s.encode("utf-8")) for names in sets.values()]


def brute_force(rows):
    counts = Counter()
    for ordered in day_sets(rows):
        counts.update(combinations(ordered, 2))
    return dict(counts)


def test_co_usage_matches_brute_force(spark):
    uses = spark.createDataFrame(ROWS, "customer_id long, usage_date date, feature_name string")
    got = {(r["feature_a"], r["feature_b"]): r["customer_days"] for r in feature_co_usage(uses).collect()}
    assert got == brute_force(ROWS)
    assert got[("Transfers", "transfers")] == 1
    assert got[("Investments", "Loans")] == 40


def test_co_usage_empty_when_no_day_has_two_features(spark):
    uses = spark.createDataFrame([(1, D1, "Loans"), (1, D1, "Loans"), (2, D2, "Transfers")],
                                 "customer_id long, usage_date date, feature_name string")
    assert feature_co_usage(uses).count() == 0


def test_day_sets_match_brute_force(spark):
    uses = spark.createDataFrame(ROWS, "customer_id long, usage_date date, feature_name string")
    got = {tuple(r["features"]): (r["feature_count"], r["customer_days"]) for r in feature_day_sets(uses).collect()}
    want = Counter(tuple(s) for s in day_sets(ROWS))
    assert got == {k: (len(k), n) for k, n in want.items()}
    assert got[("Investments", "Loans", "Transfers")] == (3, 40)
    assert got[("Transfers",)] == (1, 1)
