-- revenue_by_feature: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH owner AS (SELECT transaction_id, arg_min(struct_pack(f := feature_name), step_id).f AS feature_name FROM session_steps WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT o.feature_name, CAST(SUM(CAST(t.amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS transactions, COUNT(DISTINCT t.customer_id) AS customers
FROM transactions t LEFT JOIN owner o USING (transaction_id) GROUP BY 1;
