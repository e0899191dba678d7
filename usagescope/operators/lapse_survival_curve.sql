-- lapse_survival_curve: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH l AS (SELECT customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS day FROM login_activity),
c AS (SELECT customer_id, account_type, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup FROM customers),
v AS (SELECT account_type, MAX(day) - signup AS life, DATE '2026-06-30' - MAX(day) > 60 AS gone FROM c JOIN l USING (customer_id) WHERE day BETWEEN signup AND DATE '2026-06-30' GROUP BY customer_id, account_type, signup),
r AS (SELECT a.account_type, a.life, (SELECT COUNT(*) FROM v WHERE v.account_type IS NOT DISTINCT FROM a.account_type AND v.life >= a.life) AS at_risk, COUNT(*) AS lapsed FROM v a WHERE gone GROUP BY 1, 2)
SELECT account_type, CAST(life AS INTEGER) AS lifetime_days, at_risk, lapsed, PRODUCT(1 - lapsed / at_risk) OVER (PARTITION BY account_type ORDER BY life) AS survival FROM r;
