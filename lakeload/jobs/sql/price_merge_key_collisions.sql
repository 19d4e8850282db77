-- Store and SKU pairs whose separator-less glued key is shared with another pair.
WITH p AS (
  SELECT DISTINCT store_id, sku_code, CAST(store_id AS VARCHAR) || sku_code AS merge_key
  FROM price_batches WHERE store_id IS NOT NULL AND sku_code IS NOT NULL
)
SELECT store_id, sku_code, merge_key FROM p QUALIFY count(*) OVER (PARTITION BY merge_key) > 1
