-- primary_key_violations: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT 'customers' AS "table", CAST(customer_id AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'login_activity' AS "table", CAST(login_id AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM login_activity GROUP BY login_id HAVING login_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'transactions' AS "table", CAST(transaction_id AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM transactions GROUP BY transaction_id HAVING transaction_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'feature_usage' AS "table", CAST(usage_id AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_usage GROUP BY usage_id HAVING usage_id IS NULL OR COUNT(*) > 1;
