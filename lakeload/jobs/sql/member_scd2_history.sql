-- Member SCD2 history after folding every batch in date order.
WITH d AS (
  SELECT DISTINCT batch_date, member_id, member_code, full_name, email, city, country_code, tier,
         credit_limit, birth_date, updated_at
  FROM member_batches WHERE member_id IS NOT NULL
), c AS (
  SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY batch_date, member_id) = 1
), s AS (
  SELECT *, row_number() OVER w AS rn,
    lag(member_code) OVER w AS p1, lag(full_name) OVER w AS p2, lag(email) OVER w AS p3,
    lag(city) OVER w AS p4, lag(country_code) OVER w AS p5, lag(tier) OVER w AS p6,
    lag(credit_limit) OVER w AS p7, lag(birth_date) OVER w AS p8, lag(updated_at) OVER w AS p9
  FROM c WINDOW w AS (PARTITION BY member_id ORDER BY batch_date)
), v AS (
  SELECT * FROM s
  WHERE rn = 1 OR p1 IS DISTINCT FROM member_code OR p2 IS DISTINCT FROM full_name
     OR p3 IS DISTINCT FROM email OR p4 IS DISTINCT FROM city OR p5 IS DISTINCT FROM country_code
     OR p6 IS DISTINCT FROM tier OR p7 IS DISTINCT FROM credit_limit OR p8 IS DISTINCT FROM birth_date
     OR p9 IS DISTINCT FROM updated_at
), e AS (
  SELECT *, lead(batch_date) OVER (PARTITION BY member_id ORDER BY batch_date) AS nxt FROM v
)
SELECT member_id, member_code, full_name, email, city, country_code, tier, credit_limit, birth_date,
       updated_at, batch_date AS Start_Date, nxt AS End_Date,
       CAST(CASE WHEN nxt IS NULL THEN 1 ELSE 0 END AS INTEGER) AS IsCurrent,
       CAST(strftime(coalesce(nxt, batch_date), '%Y%m%d') AS INTEGER) AS JobrunID
FROM e
