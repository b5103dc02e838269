WITH runs AS (
  SELECT run_id, run_name, start_time,
         CASE WHEN isnan(metrics['accuracy']) THEN NULL ELSE metrics['accuracy'] END AS accuracy
  FROM model_runs
  WHERE experiment = 'review_rating_prediction'
)
SELECT run_id, run_name, accuracy, start_time
FROM runs
WHERE accuracy IS NOT NULL
ORDER BY accuracy DESC, start_time DESC, run_id ASC
LIMIT 1
