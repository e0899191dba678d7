-- sample_logins_exact: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH d AS (SELECT DISTINCT login_id, customer_id, login_date, session_minutes FROM login_activity),
r AS (SELECT *, row_number() OVER (ORDER BY (('0x' || substr(md5('42:sample_exact:' || CAST(login_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0), login_id) AS rn FROM d)
SELECT login_id, customer_id, login_date, session_minutes FROM r WHERE rn <= FLOOR((SELECT COUNT(*) FROM d) * 0.6);
