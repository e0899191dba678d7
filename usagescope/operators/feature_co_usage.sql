-- feature_co_usage: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage),
s AS (SELECT DISTINCT customer_id, usage_date, feature_name FROM u
      WHERE customer_id IS NOT NULL AND feature_name IS NOT NULL AND usage_date IS NOT NULL)
SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, CAST(COUNT(*) AS BIGINT) AS customer_days
FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.usage_date = b.usage_date AND a.feature_name < b.feature_name
GROUP BY 1, 2;
