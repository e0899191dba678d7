-- conform_login_activity: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH lu AS (SELECT DISTINCT login_id, customer_id, CASE WHEN regexp_full_match(trim(login_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(login_date) AS DATE) END AS login_date, session_minutes FROM login_activity) SELECT * FROM lu;
