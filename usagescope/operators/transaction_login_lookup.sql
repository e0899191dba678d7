-- transaction_login_lookup: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH t AS (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS day FROM transactions
  WHERE transaction_id NOT IN (SELECT transaction_id FROM session_steps WHERE transaction_id IS NOT NULL)),
l AS (SELECT customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS day, MAX(login_id) AS login_id FROM login_activity GROUP BY 1, 2)
SELECT t.transaction_id, l.login_id, l.day AS login_date, CAST(t.day - l.day AS INTEGER) AS days_before
FROM t ASOF LEFT JOIN (FROM l WHERE day IS NOT NULL) l ON t.customer_id = l.customer_id AND t.day >= l.day;
