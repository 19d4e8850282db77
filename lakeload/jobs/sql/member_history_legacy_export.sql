-- The folded member history with End_Date as text, 'null' while open.
SELECT member_id, member_code, full_name, email, city, country_code, tier, credit_limit, birth_date,
       updated_at, Start_Date, coalesce(strftime(End_Date, '%Y-%m-%d'), 'null') AS End_Date, IsCurrent, JobrunID
FROM ({{member_scd2_history}}) h
