-- Shipment table after appending each batch's clean rows whose key is not yet loaded.
WITH d AS (
  SELECT DISTINCT batch_date, shipment_id, member_id, store_id, carrier, status, shipped_at, weight_kg,
         cost, parcel_count, note
  FROM shipment_batches WHERE shipment_id IS NOT NULL
), c AS (
  SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY batch_date, shipment_id) = 1
)
SELECT shipment_id, member_id, store_id, carrier, status, shipped_at, weight_kg, cost, parcel_count, note,
       CAST(batch_date AS TIMESTAMP) AS Start_Date, CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS JobrunID
FROM c QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY batch_date) = 1
