"""The stationary share equals power iteration on pair counts computed independently in DuckDB."""

import numpy as np

from tests.compare import duckdb_rows
from usagescope.operators.features import APP_FEATURES
from usagescope.plans import queries

PAIRS_SQL = """
WITH u AS (SELECT DISTINCT usage_id, customer_id, feature_name,
             CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(trim(usage_date) AS DATE) END AS d FROM feature_usage),
o AS (SELECT feature_name AS a, LEAD(feature_name) OVER (PARTITION BY customer_id, d ORDER BY usage_id) AS b FROM u)
SELECT a, b, COUNT(*) FROM o WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
"""


def test_stationary_share_matches_power_iteration(spark, sf001):
    _, cells = duckdb_rows(sf001, PAIRS_SQL)
    names = [f for f in APP_FEATURES]
    idx = {f: i for i, f in enumerate(names)}
    p = np.zeros((5, 5))
    for a, b, n in cells:
        if a in idx and b in idx:
            p[idx[a], idx[b]] += n
    p = p / p.sum(axis=1, keepdims=True)
    share = np.full(5, 0.2)
    for _ in range(10000):
        share = share @ p
    got = {r["feature_name"]: r["share"] for r in queries.feature_transition_stationary(spark, sf001).collect()}
    assert set(got) == set(names)
    for f in names:
        assert abs(got[f] - share[idx[f]]) <= 1e-6 * share[idx[f]]
    assert abs(sum(got.values()) - 1.0) < 1e-9
