-- pseudonymised_extract: customers of the extract, in DuckDB SQL over the raw tables.
SELECT sha256('extract:' || customer_id) AS customer_key, CAST(floor(age / 10) * 10 AS INT) AS age_band, gender, province, account_type
FROM customers
QUALIFY count(*) OVER (PARTITION BY floor(age / 10), gender, province, account_type) >= 5
