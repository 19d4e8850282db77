-- Feed files in landing order per feed; refused when older than an accepted earlier file.
SELECT file_id, bronze_table, batch_date, landed_at,
       coalesce(batch_date >= max(batch_date) OVER (PARTITION BY bronze_table ORDER BY landed_at, file_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS accepted
FROM feed_files
