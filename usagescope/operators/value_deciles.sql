-- value_deciles: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH t AS (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date, CAST(amount AS DECIMAL(18,2)) AS amount FROM transactions), cv AS (SELECT customer_id, SUM(amount) AS total_value FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(total_value AS DECIMAL(28,2)) AS total_value,
  CAST(NTILE(10) OVER (ORDER BY total_value DESC NULLS LAST, customer_id) AS INTEGER) AS value_decile FROM cv;
