SELECT run_id, model_name,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY start_time ASC, run_id ASC) AS INTEGER) AS version
FROM model_runs
WHERE model_name IS NOT NULL
