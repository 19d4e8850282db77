-- The open version of every member after all batches, without audit columns.
SELECT member_id, member_code, full_name, email, city, country_code, tier, credit_limit, birth_date, updated_at
FROM ({{member_scd2_history}}) h WHERE IsCurrent = 1
