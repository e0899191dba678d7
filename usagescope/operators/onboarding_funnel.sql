-- onboarding_funnel: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, province, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers), l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity), t AS (SELECT customer_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS d FROM transactions), u AS (SELECT customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS d FROM feature_usage),
s AS (SELECT customer_id, signup_date FROM c WHERE signup_date IS NOT NULL),
fl AS (SELECT s.customer_id, MIN(l.login_date - s.signup_date) AS dl FROM s JOIN l ON l.customer_id = s.customer_id AND l.login_date >= s.signup_date GROUP BY 1),
fu AS (SELECT s.customer_id, MIN(u.d - s.signup_date) AS du FROM s JOIN u ON u.customer_id = s.customer_id AND u.d >= s.signup_date GROUP BY 1),
ft AS (SELECT s.customer_id, MIN(t.d - s.signup_date) AS dt FROM s JOIN t ON t.customer_id = s.customer_id AND t.d >= s.signup_date GROUP BY 1),
w AS (SELECT * FROM (VALUES (7), (30), (90)) v(window_days)),
x AS (SELECT w.window_days, COUNT(*) AS customers,
        COUNT(*) FILTER (WHERE dl <= w.window_days) AS logged_in,
        COUNT(*) FILTER (WHERE du <= w.window_days) AS used_feature,
        COUNT(*) FILTER (WHERE dt <= w.window_days) AS transacted
      FROM s LEFT JOIN fl USING (customer_id) LEFT JOIN fu USING (customer_id) LEFT JOIN ft USING (customer_id), w
      GROUP BY w.window_days)
SELECT CAST(window_days AS INTEGER) AS window_days, CAST(customers AS BIGINT) AS customers, CAST(logged_in AS BIGINT) AS logged_in,
  CAST(used_feature AS BIGINT) AS used_feature, CAST(transacted AS BIGINT) AS transacted,
  ROUND(100.0 * logged_in / customers, 1) AS logged_in_pct, ROUND(100.0 * used_feature / customers, 1) AS used_feature_pct,
  ROUND(100.0 * transacted / customers, 1) AS transacted_pct
FROM x;
