-- Rows and keys set aside per feed, batch date and reason: no key, or several different rows for a key.
WITH per_key AS (
    SELECT 'member' AS bronze_table, batch_date, member_id IS NULL AS keyless, count(*) AS n
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM member_batches)
    GROUP BY batch_date, member_id
    UNION ALL
    SELECT 'price', batch_date, store_id IS NULL OR sku_code IS NULL, count(*)
    FROM (SELECT DISTINCT * FROM price_batches)
    GROUP BY batch_date, store_id, sku_code
    UNION ALL
    SELECT 'shipment', batch_date, shipment_id IS NULL, count(*)
    FROM (SELECT DISTINCT * FROM shipment_batches)
    GROUP BY batch_date, shipment_id
)
SELECT
    bronze_table,
    batch_date,
    CASE WHEN keyless THEN 'null_key' ELSE 'conflicting_key' END AS reason,
    CAST(sum(n) AS BIGINT) AS quarantined_rows,
    count(*) AS quarantined_keys
FROM per_key
WHERE keyless OR n > 1
GROUP BY ALL
