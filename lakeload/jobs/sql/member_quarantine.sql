-- Member batch rows that cannot load: NULL keys, and all distinct rows of keys whose rows differ in more than the source file.
WITH d AS (SELECT DISTINCT * FROM member_batches),
k AS (
  SELECT batch_date, member_id FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM d WHERE member_id IS NOT NULL)
  GROUP BY ALL HAVING count(*) > 1
)
SELECT d.*, 'null_key' AS reason FROM d WHERE member_id IS NULL
UNION ALL
SELECT d.*, 'conflicting_key' FROM d JOIN k USING (batch_date, member_id)
