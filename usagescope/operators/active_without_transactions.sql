-- active_without_transactions: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT c.customer_id, c.province, c.account_type, CAST(COUNT(DISTINCT l.login_id) AS BIGINT) AS logins
FROM customers c JOIN login_activity l ON l.customer_id = c.customer_id
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.customer_id = c.customer_id)
GROUP BY 1, 2, 3;
