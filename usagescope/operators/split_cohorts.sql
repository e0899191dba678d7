-- split_cohorts: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH r AS (SELECT customer_id, row_number() OVER (ORDER BY (('0x' || substr(md5('42:split_cohorts:' || CAST(customer_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0), customer_id) AS rn FROM customers)
SELECT customer_id, CASE WHEN rn <= 12 THEN 'never_engaged' WHEN rn <= 24 THEN 'dormant' ELSE 'regular' END AS cohort FROM r;
