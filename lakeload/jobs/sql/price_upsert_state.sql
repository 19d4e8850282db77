-- Store price table (Type 1) after upserting every price batch in date order.
WITH d AS (
  SELECT DISTINCT batch_date, store_id, sku_code, product_name, list_price, promo_price, currency,
         valid_from, is_active, tags
  FROM price_batches WHERE store_id IS NOT NULL AND sku_code IS NOT NULL
), c AS (
  SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY batch_date, store_id, sku_code) = 1
), s AS (
  SELECT *, row_number() OVER w AS rn,
    lag(product_name) OVER w AS p1, lag(list_price) OVER w AS p2, lag(promo_price) OVER w AS p3,
    lag(currency) OVER w AS p4, lag(valid_from) OVER w AS p5, lag(is_active) OVER w AS p6,
    lag(tags) OVER w AS p7
  FROM c WINDOW w AS (PARTITION BY store_id, sku_code ORDER BY batch_date)
), v AS (
  SELECT * FROM s
  WHERE rn = 1 OR p1 IS DISTINCT FROM product_name OR p2 IS DISTINCT FROM list_price
     OR p3 IS DISTINCT FROM promo_price OR p4 IS DISTINCT FROM currency OR p5 IS DISTINCT FROM valid_from
     OR p6 IS DISTINCT FROM is_active OR p7 IS DISTINCT FROM tags
)
SELECT store_id, sku_code, product_name, list_price, promo_price, currency, valid_from, is_active, tags,
       CAST(min(batch_date) OVER k AS TIMESTAMP) AS Created_Date, CAST(batch_date AS TIMESTAMP) AS Updated_Date,
       CAST(strftime(min(batch_date) OVER k, '%Y%m%d') AS INTEGER) AS JobrunID
FROM v WINDOW k AS (PARTITION BY store_id, sku_code)
QUALIFY row_number() OVER (PARTITION BY store_id, sku_code ORDER BY batch_date DESC) = 1
