-- feature_day_sets: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage),
s AS (SELECT customer_id, usage_date, list_sort(list(DISTINCT feature_name)) AS features FROM u
      WHERE customer_id IS NOT NULL AND feature_name IS NOT NULL AND usage_date IS NOT NULL
      GROUP BY customer_id, usage_date)
SELECT features, CAST(len(features) AS INTEGER) AS feature_count, CAST(COUNT(*) AS BIGINT) AS customer_days
FROM s
GROUP BY features;
