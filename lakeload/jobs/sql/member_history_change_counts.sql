-- Versions opened and closed, new members and rows in force per member batch date.
WITH h AS ({{member_scd2_history}}),
d AS (SELECT DISTINCT batch_date FROM member_batches),
f AS (SELECT member_id, min(Start_Date) AS first_start FROM h GROUP BY member_id)
SELECT d.batch_date,
       CAST((SELECT count(*) FROM h WHERE h.Start_Date = d.batch_date) AS BIGINT) AS versions_opened,
       CAST((SELECT count(*) FROM h WHERE h.End_Date = d.batch_date) AS BIGINT) AS versions_closed,
       CAST((SELECT count(*) FROM f WHERE f.first_start = d.batch_date) AS BIGINT) AS new_members,
       CAST((SELECT count(*) FROM h WHERE h.Start_Date <= d.batch_date
              AND (h.End_Date IS NULL OR h.End_Date > d.batch_date)) AS BIGINT) AS current_rows
FROM d
