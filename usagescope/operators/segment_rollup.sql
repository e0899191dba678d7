-- segment_rollup: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH lu AS (SELECT DISTINCT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity), t AS (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date, CAST(amount AS DECIMAL(18,2)) AS amount FROM transactions),
lc AS (SELECT customer_id, COUNT(*) AS n FROM lu GROUP BY 1),
tc AS (SELECT customer_id, SUM(amount) AS v FROM t GROUP BY 1),
b AS (SELECT c.province, c.account_type, lc.n, tc.v FROM customers c LEFT JOIN lc USING (customer_id) LEFT JOIN tc USING (customer_id))
SELECT CASE GROUPING(province, account_type) WHEN 0 THEN 'pair' WHEN 1 THEN 'province' ELSE 'total' END AS level,
  province, account_type, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS logins,
  CAST(SUM(v) AS DECIMAL(28,2)) AS revenue
FROM b GROUP BY ROLLUP (province, account_type);
