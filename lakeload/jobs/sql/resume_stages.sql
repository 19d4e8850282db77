-- Per entry and batch date, the first stage not yet done and the runs that tried it.
WITH s AS (
  SELECT entry_no, batch_date, stage, bool_or(status IN ('succeeded', 'skipped')) AS done,
         count(DISTINCT run_id) AS runs, min(bronze_table) AS bt
  FROM load_runs GROUP BY ALL
), b AS (
  SELECT entry_no, batch_date, min(bt) AS bronze_table,
    CASE WHEN NOT coalesce(bool_or(done) FILTER (WHERE stage = 'validate'), false) THEN 'validate'
         WHEN NOT coalesce(bool_or(done) FILTER (WHERE stage = 'guard'), false) THEN 'guard'
         WHEN NOT coalesce(bool_or(done) FILTER (WHERE stage = 'archive'), false) THEN 'archive'
         WHEN NOT coalesce(bool_or(done) FILTER (WHERE stage = 'bronze'), false) THEN 'bronze'
         WHEN NOT coalesce(bool_or(done) FILTER (WHERE stage = 'silver'), false) THEN 'silver'
         ELSE 'done' END AS resume_stage
  FROM s GROUP BY entry_no, batch_date
)
SELECT b.entry_no, b.bronze_table, b.batch_date, b.resume_stage,
       CAST(CASE WHEN b.resume_stage = 'done' THEN 0 ELSE coalesce(s.runs, 0) END AS BIGINT) AS attempts
FROM b LEFT JOIN s ON s.entry_no = b.entry_no AND s.batch_date = b.batch_date AND s.stage = b.resume_stage
