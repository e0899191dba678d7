-- signup_cohort_retention: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, age, gender, province, account_type, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers), l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity),
k AS (SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month, year(signup_date) * 12 + month(signup_date) AS sm
      FROM c WHERE signup_date IS NOT NULL),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM k GROUP BY 1)
SELECT k.cohort_month, CAST(year(l.login_date) * 12 + month(l.login_date) - k.sm AS INTEGER) AS months_since_signup,
  CAST(COUNT(DISTINCT k.customer_id) AS BIGINT) AS active_customers, CAST(MAX(sz.cohort_size) AS BIGINT) AS cohort_size
FROM k JOIN l ON l.customer_id = k.customer_id AND l.login_date IS NOT NULL JOIN sz ON sz.cohort_month = k.cohort_month
GROUP BY 1, 2;
