-- stickiness_by_month: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity),
v AS (SELECT * FROM l WHERE login_date IS NOT NULL AND customer_id IS NOT NULL),
d AS (SELECT strftime(login_date, '%Y-%m') AS month, login_date, COUNT(DISTINCT customer_id) AS dau FROM v GROUP BY 1, 2),
m AS (SELECT strftime(login_date, '%Y-%m') AS month, COUNT(DISTINCT customer_id) AS mau FROM v GROUP BY 1)
SELECT m.month, CAST(mau AS BIGINT) AS monthly_users, AVG(dau) AS avg_daily_users, AVG(dau) / mau AS stickiness
FROM m JOIN d USING (month) GROUP BY m.month, mau;
