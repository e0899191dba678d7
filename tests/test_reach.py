"""Reach of feature pairs over runs of months, estimated from stored sketches, against exact counts."""

from tests.compare import duckdb_rows
from usagescope.plans import queries

EXACT = """
WITH u AS (
  SELECT DISTINCT customer_id, feature_name AS f, trim(usage_date)[1:7] AS m FROM feature_usage
  WHERE customer_id IS NOT NULL AND regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim(usage_date) AS DATE) IS NOT NULL
    AND feature_name IN ('Transfer Money', 'Buy Airtime', 'Pay Bills', 'Investments', 'Loan Applications')
), m AS (SELECT DISTINCT m FROM u), f AS (SELECT DISTINCT f FROM u),
p AS (SELECT DISTINCT a.m AS x, b.m AS y, customer_id, f FROM m a JOIN m b ON a.m <= b.m JOIN u ON u.m BETWEEN a.m AND b.m),
g AS (SELECT x, y, a.f AS a, b.f AS b, customer_id, count(DISTINCT p.f) AS n FROM p JOIN f a ON true JOIN f b ON a.f <= b.f AND p.f IN (a.f, b.f) GROUP BY ALL)
SELECT x, y, a, b, count(*), count(*) FILTER (n = 2 OR a = b) FROM g GROUP BY ALL
"""


def test_every_period_and_pair_is_within_five_percent(spark, sf001):
    _, rows = duckdb_rows(sf001, EXACT)
    exact = {tuple(r[:4]): r[4:] for r in rows}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in queries.reach_of_any_period(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, (either, both) in exact.items():
        assert abs(got[key][0] - either) <= 0.05 * either and abs(got[key][1] - both) <= 0.05 * either, key
