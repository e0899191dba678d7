-- sample_uses_per_customer: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH d AS (SELECT DISTINCT usage_id, customer_id, feature_name, usage_date FROM feature_usage),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY (('0x' || substr(md5('42:sample_per_group:' || CAST(usage_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0), usage_id) AS rn FROM d)
SELECT usage_id, customer_id, feature_name, usage_date FROM r WHERE rn <= 2;
