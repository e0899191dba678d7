-- feature_drop_off: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH s AS (SELECT DISTINCT step_id, login_id, feature_name, outcome FROM session_steps),
l AS (SELECT DISTINCT login_id, customer_id FROM login_activity),
j AS (SELECT s.*, l.customer_id, s.login_id IS NOT NULL AND s.step_id = MAX(s.step_id) OVER (PARTITION BY s.login_id) AS ends FROM s LEFT JOIN l ON l.login_id = s.login_id)
SELECT feature_name, COUNT(*) AS opened, COUNT(*) FILTER (outcome = 'completed') AS completed,
COUNT(*) FILTER (outcome = 'completed') / COUNT(*) AS completion_rate, COUNT(DISTINCT customer_id) AS customers_opened,
COUNT(DISTINCT customer_id) FILTER (outcome = 'completed') AS customers_completed, COUNT(*) FILTER (ends) AS sessions_ended,
COUNT(*) FILTER (ends AND outcome IN ('abandoned', 'failed')) AS ended_unfinished FROM j GROUP BY 1;
