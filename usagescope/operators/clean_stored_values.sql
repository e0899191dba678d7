-- clean_stored_values: values that a repair changes or can't read, in DuckDB SQL over the raw tables.
WITH stored AS (
  SELECT 'customers' AS "table", 'province' AS "column", province AS v FROM customers
  UNION ALL SELECT 'customers', 'signup_date', signup_date FROM customers
  UNION ALL SELECT 'login_activity', 'login_date', login_date FROM login_activity
  UNION ALL SELECT 'transactions', 'transaction_date', transaction_date FROM transactions
  UNION ALL SELECT 'feature_usage', 'feature_name', feature_name FROM feature_usage
  UNION ALL SELECT 'feature_usage', 'usage_date', usage_date FROM feature_usage
), listed AS (
  SELECT unnest(['Gauteng', 'Western Cape', 'KZN', 'Eastern Cape', 'Limpopo', 'Free State']) AS name, 'province' AS "column"
  UNION ALL SELECT unnest(['Transfer Money', 'Buy Airtime', 'Pay Bills', 'Investments', 'Loan Applications']), 'feature_name'
), counted AS (
  SELECT "table", "column", v, count(*) AS n, trim(regexp_replace(v, '[ \t\r\n]+', ' ', 'g')) AS t
  FROM stored WHERE v IS NOT NULL GROUP BY ALL
), cleaned AS (
  SELECT c.*, CASE
    WHEN c."column" IN ('province', 'feature_name') THEN l.name
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN CAST(TRY_CAST(t AS DATE) AS VARCHAR)
    WHEN regexp_full_match(t, '\d{4}/\d\d/\d\d') THEN CAST(TRY_CAST(replace(t, '/', '-') AS DATE) AS VARCHAR)
    WHEN regexp_full_match(t, '\d\d-\d\d-\d{4}') THEN CAST(TRY_CAST(t[7:10] || '-' || t[4:5] || '-' || t[1:2] AS DATE) AS VARCHAR)
  END AS clean
  FROM counted c LEFT JOIN listed l ON l."column" = c."column" AND lower(l.name) = lower(t)
)
SELECT "table", "column", v AS stored_value, clean AS clean_value, n AS "rows" FROM cleaned WHERE clean IS DISTINCT FROM v
