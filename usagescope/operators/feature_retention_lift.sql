-- feature_retention_lift: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, province, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers), l AS (SELECT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity), u AS (SELECT customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS d FROM feature_usage),
last AS (SELECT customer_id, MAX(login_date) AS last_login FROM l GROUP BY 1),
s AS (SELECT c.customer_id, c.signup_date, (last.last_login IS NULL OR DATE '2026-06-30' - last.last_login > 60) AS dormant
      FROM c LEFT JOIN last ON last.customer_id = c.customer_id WHERE c.signup_date IS NOT NULL),
tot AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dormant) AS d FROM s),
f AS (SELECT customer_id, feature_name, MIN(d) AS first_use FROM u WHERE feature_name IS NOT NULL GROUP BY 1, 2),
e AS (SELECT f.feature_name, s.dormant FROM f JOIN s ON s.customer_id = f.customer_id WHERE f.first_use - s.signup_date <= 30),
g AS (SELECT feature_name, COUNT(*) AS adopters, COUNT(*) FILTER (WHERE dormant) AS da FROM e GROUP BY 1)
SELECT feature_name, CAST(adopters AS BIGINT) AS adopters, ROUND(100.0 * da / adopters, 1) AS adopters_dormant_pct,
  CAST(tot.n - adopters AS BIGINT) AS others, ROUND(100.0 * (tot.d - da) / NULLIF(tot.n - adopters, 0), 1) AS others_dormant_pct,
  ROUND(100.0 * (tot.d - da) / NULLIF(tot.n - adopters, 0) - 100.0 * da / adopters, 1) AS retention_lift
FROM g, tot;
