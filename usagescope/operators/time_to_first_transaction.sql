-- time_to_first_transaction: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, age, gender, province, account_type, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers), t AS (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date, CAST(amount AS DECIMAL(18,2)) AS amount FROM transactions),
f AS (SELECT customer_id, MIN(transaction_date) AS first_transaction_date FROM t GROUP BY customer_id)
SELECT c.customer_id, c.signup_date, f.first_transaction_date,
  CAST(f.first_transaction_date - c.signup_date AS INTEGER) AS days_to_first_transaction
FROM c JOIN f ON f.customer_id = c.customer_id;
