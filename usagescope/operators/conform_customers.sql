-- conform_customers: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH c AS (SELECT customer_id, age, gender, province, account_type, CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date FROM customers) SELECT * FROM c;
