-- Key gate on lineitem with the composite key (l_orderkey, l_linenumber).
WITH k AS (
  SELECT l_orderkey IS NULL OR l_linenumber IS NULL AS has_null, count(*) AS n
  FROM lineitem GROUP BY l_orderkey, l_linenumber
)
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_key_rows,
       CAST(sum(n - 1) AS BIGINT) AS excess_rows,
       coalesce(sum(n) FILTER (WHERE has_null), 0) = 0 AND sum(n - 1) = 0 AS passed
FROM k
