-- login_gaps: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity), dd AS (SELECT DISTINCT customer_id, login_date AS day FROM l WHERE customer_id IS NOT NULL AND login_date IS NOT NULL),
g AS (SELECT customer_id, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM dd)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS login_days, AVG(gap) AS mean_gap_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2;
