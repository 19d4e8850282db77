-- Key gate report per feed and batch date.
WITH k AS (
  SELECT 'member' AS bronze_table, batch_date, member_id IS NULL AS has_null, count(*) AS n
  FROM member_batches GROUP BY batch_date, member_id
  UNION ALL
  SELECT 'price', batch_date, store_id IS NULL OR sku_code IS NULL, count(*)
  FROM price_batches GROUP BY batch_date, store_id, sku_code
  UNION ALL
  SELECT 'shipment', batch_date, shipment_id IS NULL, count(*)
  FROM shipment_batches GROUP BY batch_date, shipment_id
)
SELECT bronze_table, batch_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_key_rows,
       CAST(sum(n - 1) AS BIGINT) AS excess_rows,
       coalesce(sum(n) FILTER (WHERE has_null), 0) = 0 AND sum(n - 1) = 0 AS passed
FROM k GROUP BY bronze_table, batch_date
