-- monthly_dormancy_snapshots: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, age, gender, province, account_type, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers), l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity),
s AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS snapshot_date
      FROM range(DATE '2025-11-01', DATE '2026-07-01', INTERVAL 1 MONTH) r(d)),
x AS (SELECT s.snapshot_date, c.customer_id,
        (SELECT MAX(l.login_date) FROM l WHERE l.customer_id = c.customer_id AND l.login_date <= s.snapshot_date) AS last_login
      FROM s JOIN c ON c.signup_date IS NOT NULL AND c.signup_date <= s.snapshot_date)
SELECT s.snapshot_date, CAST(COUNT(x.customer_id) AS BIGINT) AS customers,
  CAST(COUNT(x.customer_id) FILTER (WHERE x.last_login IS NULL OR x.snapshot_date - x.last_login > 60) AS BIGINT) AS dormant_customers
FROM s LEFT JOIN x ON x.snapshot_date = s.snapshot_date GROUP BY s.snapshot_date;
