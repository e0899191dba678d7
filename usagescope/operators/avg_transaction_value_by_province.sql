-- avg_transaction_value_by_province: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH t AS (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date, CAST(amount AS DECIMAL(18,2)) AS amount FROM transactions)
SELECT c.province, CAST(AVG(t.amount) AS DOUBLE) AS avg_amount, CAST(COUNT(t.amount) AS BIGINT) AS transactions
FROM t JOIN customers c ON c.customer_id = t.customer_id GROUP BY c.province;
