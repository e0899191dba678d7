-- assign_test_cells: reference result in DuckDB SQL over the raw tables, used by the test suite.
SELECT customer_id, CASE WHEN (('0x' || substr(md5('42:assign_weighted:' || CAST(customer_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0) < 0.7 THEN 'control' ELSE 'treatment' END AS cell FROM customers;
