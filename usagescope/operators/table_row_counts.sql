-- table_row_counts: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT 'customers' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM customers
UNION ALL SELECT 'login_activity', COUNT(*) FROM login_activity
UNION ALL SELECT 'transactions', COUNT(*) FROM transactions
UNION ALL SELECT 'feature_usage', COUNT(*) FROM feature_usage;
