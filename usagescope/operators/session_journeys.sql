-- session_journeys: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH s AS (SELECT DISTINCT step_id, login_id, feature_name FROM session_steps WHERE login_id IS NOT NULL),
p AS (SELECT login_id, feature_name AS a, LEAD(feature_name) OVER (PARTITION BY login_id ORDER BY step_id) AS b FROM s),
c AS (SELECT a, b, COUNT(*) AS times, COUNT(DISTINCT login_id) AS sessions FROM p WHERE b IS NOT NULL GROUP BY a, b)
SELECT a AS current_feature, b AS next_feature, times, sessions, times / SUM(times) OVER (PARTITION BY a) AS share FROM c;
