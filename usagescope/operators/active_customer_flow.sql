-- active_customer_flow: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH d AS (SELECT customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS day FROM login_activity WHERE customer_id IS NOT NULL),
a AS (SELECT DISTINCT customer_id, date_trunc('month', day) AS m FROM d WHERE day IS NOT NULL),
months AS (SELECT unnest(generate_series((SELECT MIN(m) FROM a), (SELECT MAX(m) FROM a), INTERVAL 1 MONTH)) AS m),
f AS (SELECT customer_id, MIN(m) AS first FROM a GROUP BY 1)
SELECT strftime(months.m, '%Y-%m') AS month,
(SELECT COUNT(*) FROM a WHERE a.m = months.m) AS active,
(SELECT COUNT(*) FROM f WHERE f.first = months.m) AS new,
(SELECT COUNT(*) FROM a JOIN a b ON a.customer_id = b.customer_id AND b.m = a.m - INTERVAL 1 MONTH WHERE a.m = months.m) AS kept,
(SELECT COUNT(*) FROM a JOIN f USING (customer_id) LEFT JOIN a b ON a.customer_id = b.customer_id AND b.m = a.m - INTERVAL 1 MONTH WHERE a.m = months.m AND f.first < a.m AND b.m IS NULL) AS returned,
(SELECT COUNT(*) FROM a b LEFT JOIN a ON a.customer_id = b.customer_id AND a.m = b.m + INTERVAL 1 MONTH WHERE b.m = months.m - INTERVAL 1 MONTH AND a.m IS NULL) AS lost
FROM months;
