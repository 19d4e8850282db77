-- Old-format member history with End_Date as a nullable date and a flag for unreadable text.
SELECT member_id, member_code, full_name, email, city, country_code, tier, credit_limit, birth_date,
       updated_at, Start_Date,
       CASE WHEN regexp_matches(End_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(End_Date, '%Y-%m-%d')::DATE END AS End_Date,
       IsCurrent, JobrunID,
       End_Date <> 'null' AND (NOT regexp_matches(End_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                              OR try_strptime(End_Date, '%Y-%m-%d') IS NULL) AS end_date_unreadable
FROM member_history_legacy
