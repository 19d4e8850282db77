-- Each member's version in force at the end of 2025-06-06, from the folded history.
SELECT member_id, member_code, full_name, email, city, country_code, tier, credit_limit, birth_date,
       updated_at, Start_Date
FROM ({{member_scd2_history}}) h
WHERE Start_Date <= DATE '2025-06-06' AND (End_Date IS NULL OR End_Date > DATE '2025-06-06')
