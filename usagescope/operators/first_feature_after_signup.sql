-- first_feature_after_signup: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, age, gender, province, account_type, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers), u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage),
x AS (SELECT c.customer_id, u.feature_name,
        row_number() OVER (PARTITION BY c.customer_id ORDER BY u.usage_date, u.usage_id) AS rn
      FROM c JOIN u ON u.customer_id = c.customer_id
      WHERE c.signup_date IS NOT NULL AND u.usage_date IS NOT NULL AND u.usage_date >= c.signup_date)
SELECT feature_name AS first_feature, CAST(COUNT(*) AS BIGINT) AS customers FROM x WHERE rn = 1 GROUP BY 1;
