WITH works AS (
  SELECT asin, min(asin) OVER (PARTITION BY work_id) AS work_id, count(*) OVER (PARTITION BY work_id) AS editions
  FROM (SELECT DISTINCT asin, work_id FROM book_editions WHERE work_id IS NOT NULL)
)
SELECT asin, work_id, CAST(editions AS BIGINT) AS editions
FROM works WHERE editions > 1
