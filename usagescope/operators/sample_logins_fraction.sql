-- sample_logins_fraction: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT DISTINCT login_id, customer_id, login_date, session_minutes FROM login_activity
WHERE (('0x' || substr(md5('42:sample_fraction:' || CAST(login_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0) < 0.45;
