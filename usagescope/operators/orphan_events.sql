-- orphan_events: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT 'login_activity' AS "table", customer_id, CAST(COUNT(*) AS BIGINT) AS rows FROM login_activity e
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = e.customer_id) GROUP BY customer_id
UNION ALL SELECT 'transactions' AS "table", customer_id, CAST(COUNT(*) AS BIGINT) AS rows FROM transactions e
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = e.customer_id) GROUP BY customer_id
UNION ALL SELECT 'feature_usage' AS "table", customer_id, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_usage e
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = e.customer_id) GROUP BY customer_id;
