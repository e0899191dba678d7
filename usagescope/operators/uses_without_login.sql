-- uses_without_login: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity), u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage)
SELECT u.usage_id, u.customer_id, u.usage_date FROM u
WHERE u.customer_id IS NOT NULL AND u.usage_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.customer_id = u.customer_id AND l.login_date = u.usage_date);
