-- quarantine_bad_dates: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT 'customers' AS "table", customer_id AS row_id, signup_date AS raw_value FROM customers WHERE signup_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END) IS NULL
UNION ALL SELECT 'login_activity' AS "table", login_id AS row_id, login_date AS raw_value FROM login_activity WHERE login_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END) IS NULL
UNION ALL SELECT 'transactions' AS "table", transaction_id AS row_id, transaction_date AS raw_value FROM transactions WHERE transaction_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(transaction_date) AS DATE) END) IS NULL
UNION ALL SELECT 'feature_usage' AS "table", usage_id AS row_id, usage_date AS raw_value FROM feature_usage WHERE usage_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END) IS NULL;
