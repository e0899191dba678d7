-- customer_profile: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH lu AS (SELECT DISTINCT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity), t AS (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date, CAST(amount AS DECIMAL(18,2)) AS amount FROM transactions), u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage),
lc AS (SELECT customer_id, COUNT(*) AS logins, SUM(session_minutes) AS total_minutes, MAX(login_date) AS last_login FROM lu GROUP BY 1),
tc AS (SELECT customer_id, COUNT(*) AS transactions, SUM(amount) AS total_value FROM t GROUP BY 1),
uc AS (SELECT customer_id, COUNT(*) AS feature_uses, COUNT(DISTINCT feature_name) AS distinct_features FROM u GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(logins, 0) AS BIGINT) AS logins, CAST(total_minutes AS BIGINT) AS total_minutes, last_login,
  CAST(COALESCE(transactions, 0) AS BIGINT) AS transactions, CAST(total_value AS DECIMAL(28,2)) AS total_value,
  CAST(COALESCE(feature_uses, 0) AS BIGINT) AS feature_uses, CAST(COALESCE(distinct_features, 0) AS BIGINT) AS distinct_features,
  (last_login IS NULL OR DATE '2026-06-30' - last_login > 60) AS dormant
FROM customers c LEFT JOIN lc USING (customer_id) LEFT JOIN tc USING (customer_id) LEFT JOIN uc USING (customer_id);
