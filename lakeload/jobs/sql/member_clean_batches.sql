-- Cleaned member batches: NULL keys dropped, identical rows once, keys with several rows dropped.
WITH d AS (
  SELECT DISTINCT batch_date, member_id, member_code, full_name, email, city, country_code, tier,
         credit_limit, birth_date, updated_at
  FROM member_batches WHERE member_id IS NOT NULL
)
SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY batch_date, member_id) = 1
