-- Distinct key tuples per feed, with NULL as a value, and without NULLs.
SELECT 'member' AS bronze_table, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE member_id IS NOT NULL) AS BIGINT) AS distinct_keys_without_null
FROM (SELECT DISTINCT member_id FROM member_batches)
UNION ALL
SELECT 'price', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE store_id IS NOT NULL AND sku_code IS NOT NULL) AS BIGINT)
FROM (SELECT DISTINCT store_id, sku_code FROM price_batches)
UNION ALL
SELECT 'shipment', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE shipment_id IS NOT NULL) AS BIGINT)
FROM (SELECT DISTINCT shipment_id FROM shipment_batches)
