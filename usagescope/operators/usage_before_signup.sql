-- usage_before_signup: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, age, gender, province, account_type, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers), u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage)
SELECT u.usage_id, u.customer_id, u.usage_date, c.signup_date FROM u JOIN c ON c.customer_id = u.customer_id
WHERE u.usage_date < c.signup_date;
