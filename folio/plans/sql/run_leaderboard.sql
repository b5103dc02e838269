WITH runs AS (
  SELECT run_id, run_name, start_time,
         CASE WHEN isnan(metrics['accuracy']) THEN NULL ELSE metrics['accuracy'] END AS accuracy
  FROM model_runs
  WHERE experiment = 'review_rating_prediction'
)
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC NULLS LAST, start_time DESC, run_id ASC) AS INTEGER) AS position,
       run_id, accuracy, run_name
FROM runs
