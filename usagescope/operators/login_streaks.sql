-- login_streaks: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity), dd AS (SELECT DISTINCT customer_id, login_date AS day FROM l WHERE customer_id IS NOT NULL AND login_date IS NOT NULL),
r AS (SELECT customer_id, day, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS g FROM dd),
s AS (SELECT customer_id, COUNT(*) AS n, MAX(day) AS e FROM r GROUP BY customer_id, g),
b AS (SELECT customer_id, n, e, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, e DESC) AS rn FROM s)
SELECT customer_id, CAST(n AS INTEGER) AS longest_streak_days, e AS streak_end FROM b WHERE rn = 1;
