-- three_step_journeys: reference result in DuckDB SQL over the raw tables, used by the test suite.
WITH u AS (SELECT DISTINCT usage_id, customer_id, feature_name, CASE WHEN regexp_full_match(trim(usage_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(usage_date) AS DATE) END AS usage_date FROM feature_usage),
o AS (SELECT feature_name AS s1,
             LEAD(feature_name, 1) OVER w AS s2, LEAD(feature_name, 2) OVER w AS s3, LEAD(usage_id, 2) OVER w AS id3
      FROM u WINDOW w AS (PARTITION BY customer_id, usage_date ORDER BY usage_id))
SELECT s1 AS step_1, s2 AS step_2, s3 AS step_3, CAST(COUNT(*) AS BIGINT) AS times
FROM o WHERE id3 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL GROUP BY 1, 2, 3
ORDER BY 4 DESC, 1 ASC NULLS FIRST, 2 ASC NULLS FIRST, 3 ASC NULLS FIRST LIMIT 10;
