WITH runs AS (
  SELECT run_id, run_name, model_name, model_path, start_time,
         CASE WHEN isnan(metrics['accuracy']) THEN NULL ELSE metrics['accuracy'] END AS accuracy
  FROM model_runs
  WHERE experiment = 'review_rating_prediction'
), best AS (
  SELECT * FROM runs WHERE accuracy IS NOT NULL
  ORDER BY accuracy DESC, start_time DESC, run_id ASC
  LIMIT 1
)
SELECT run_id, run_name, model_name, model_path, accuracy
FROM best
WHERE contains(run_name, 'sklearn')
