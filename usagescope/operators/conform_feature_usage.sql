-- conform_feature_usage: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage) SELECT * FROM u;
