-- province_engagement_trend: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH lu AS (SELECT DISTINCT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity)
SELECT strftime(lu.login_date, '%Y-%m') AS month, c.province, CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS active_users,
  ROUND(AVG(lu.session_minutes), 1) AS avg_session_minutes
FROM lu JOIN customers c ON c.customer_id = lu.customer_id WHERE lu.login_date IS NOT NULL GROUP BY 1, 2;
