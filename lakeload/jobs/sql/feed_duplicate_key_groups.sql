-- Keys on more than one row within one batch, with row and distinct-row counts.
SELECT 'member' AS bronze_table, batch_date, CAST(member_id AS VARCHAR) AS key_1, CAST(NULL AS VARCHAR) AS key_2,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT m) AS BIGINT) AS distinct_rows
FROM (SELECT batch_date, member_id, m AS m FROM member_batches m) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'price', batch_date, CAST(store_id AS VARCHAR), sku_code, CAST(count(*) AS BIGINT), CAST(count(DISTINCT p) AS BIGINT)
FROM (SELECT batch_date, store_id, sku_code, p AS p FROM price_batches p) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'shipment', batch_date, CAST(shipment_id AS VARCHAR), CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), CAST(count(DISTINCT s) AS BIGINT)
FROM (SELECT batch_date, shipment_id, s AS s FROM shipment_batches s) GROUP BY ALL HAVING count(*) > 1
