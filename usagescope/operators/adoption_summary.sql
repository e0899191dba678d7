-- adoption_summary: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, age, gender, province, account_type, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers), u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage),
f AS (SELECT customer_id, MIN(usage_date) AS first_use_date FROM u WHERE feature_name = 'Investments' GROUP BY customer_id),
a AS (SELECT CAST(f.first_use_date - c.signup_date AS INTEGER) AS d FROM c JOIN f ON f.customer_id = c.customer_id)
SELECT ROUND(AVG(d), 1) AS avg_days_to_adopt, CAST(COUNT(*) AS BIGINT) AS adopters,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM customers) AS total_customers FROM a;
