-- revenue_anomalies: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH sold AS (SELECT province, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS day, SUM(CAST(amount AS DECIMAL(18,2))) AS revenue FROM transactions JOIN customers USING (customer_id) GROUP BY 1, 2),
span AS (SELECT province, UNNEST(GENERATE_SERIES(MIN(day), DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day FROM sold WHERE day <= DATE '2026-06-30' GROUP BY 1),
daily AS (SELECT s.province, s.day, COALESCE(sold.revenue, 0) AS revenue FROM span s LEFT JOIN sold ON s.province IS NOT DISTINCT FROM sold.province AND s.day = sold.day),
near AS (SELECT a.province, a.day, a.revenue, b.revenue AS other FROM daily a JOIN daily b ON a.province IS NOT DISTINCT FROM b.province AND a.day <> b.day AND ABS(a.day - b.day) <= 56 AND (a.day - b.day) % 7 = 0),
usual AS (SELECT province, day, revenue, MEDIAN(CAST(other AS DOUBLE)) AS expected, LIST(CAST(other AS DOUBLE)) AS others FROM near GROUP BY ALL HAVING COUNT(*) >= 8),
d AS (SELECT *, LIST_MEDIAN(LIST_TRANSFORM(others, lambda x: ABS(x - expected))) AS deviation FROM usual)
SELECT province, day, CAST(revenue AS DECIMAL(28,2)) AS revenue, expected, deviation FROM d WHERE deviation > 0 AND ABS(revenue - expected) > 5 * deviation;
