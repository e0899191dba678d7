-- events_after_reporting_date: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT DISTINCT 'login_activity' AS "table", login_id AS event_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS event_date FROM login_activity WHERE (CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END) > DATE '2026-06-30'
UNION ALL SELECT DISTINCT 'transactions' AS "table", transaction_id AS event_id, CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END AS event_date FROM transactions WHERE (CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END) > DATE '2026-06-30'
UNION ALL SELECT DISTINCT 'feature_usage' AS "table", usage_id AS event_id, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS event_date FROM feature_usage WHERE (CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END) > DATE '2026-06-30';
