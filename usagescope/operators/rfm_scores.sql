-- rfm_scores: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH t AS (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date, CAST(amount AS DECIMAL(18,2)) AS amount FROM transactions),
p AS (SELECT t.customer_id, CAST(DATE '2026-06-30' - MAX(t.transaction_date) AS INTEGER) AS recency_days,
        CAST(COUNT(*) AS BIGINT) AS frequency, CAST(SUM(t.amount) AS DECIMAL(28,2)) AS monetary
      FROM t JOIN customers c ON c.customer_id = t.customer_id GROUP BY t.customer_id)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(6 - NTILE(5) OVER (ORDER BY recency_days ASC NULLS LAST, customer_id) AS INTEGER) AS r_score,
  CAST(6 - NTILE(5) OVER (ORDER BY frequency DESC NULLS LAST, customer_id) AS INTEGER) AS f_score,
  CAST(6 - NTILE(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS INTEGER) AS m_score
FROM p;
