-- assign_row_ids: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT usage_id, CAST(row_number() OVER (ORDER BY usage_id) AS BIGINT) AS row_id FROM (SELECT DISTINCT usage_id FROM feature_usage);
