-- churn_by_month: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity),
last AS (SELECT customer_id, MAX(login_date) AS last_login FROM l WHERE login_date IS NOT NULL GROUP BY customer_id)
SELECT strftime(last.last_login + 61, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS churned_customers
FROM customers c JOIN last ON last.customer_id = c.customer_id
WHERE DATE '2026-06-30' - last.last_login > 60 GROUP BY 1;
