-- customer_change_points: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup, DATE '2026-06-30' - signup + 1 AS n FROM customers),
l AS (SELECT DISTINCT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS day FROM login_activity),
per AS (SELECT customer_id, signup, n, LIST(day - signup + 1) AS places FROM c JOIN l USING (customer_id) WHERE day BETWEEN signup AND DATE '2026-06-30' GROUP BY ALL),
-- Every day of every customer's period, with the logins up to it.
k AS (SELECT customer_id, signup, n, LEN(places) AS total, UNNEST(RANGE(1, n)) AS k, places FROM per),
s AS (SELECT customer_id, signup, n, total, k, LEN(LIST_FILTER(places, lambda x: x <= k)) AS seen FROM k),
best AS (SELECT customer_id, signup, n, total, FIRST(STRUCT_PACK(k, seen) ORDER BY ABS(n * seen - total * k) DESC, k) AS b FROM s GROUP BY ALL)
SELECT customer_id, CAST(signup + CAST(b.k AS INTEGER) AS DATE) AS change_date, b.seen / b.k AS logins_per_day_before, (total - b.seen) / (n - b.k) AS logins_per_day_after,
  ABS(n * b.seen - total * b.k) / n / SQRT(total) AS score
FROM best WHERE score > 1.358;
