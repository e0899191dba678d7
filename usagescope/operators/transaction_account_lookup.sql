-- transaction_account_lookup: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT t.transaction_id, t.customer_id, c.account_type, CAST(t.amount AS DECIMAL(18,2)) AS amount
FROM transactions t LEFT JOIN customers c ON c.customer_id = t.customer_id;
