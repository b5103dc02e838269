WITH works AS (
  SELECT asin, min(asin) OVER (PARTITION BY work_id) AS work_id, count(*) OVER (PARTITION BY work_id) AS editions
  FROM (SELECT DISTINCT asin, work_id FROM book_editions WHERE work_id IS NOT NULL)
), g AS (
  SELECT b.reviewerID, b.unixReviewTime, b.reviewText,
         list_sort(list_distinct(list(b.asin))) AS asins, CAST(count(*) AS BIGINT) AS rows
  FROM book_reviews b JOIN works w ON b.asin = w.asin
  WHERE b.reviewerID IS NOT NULL AND b.reviewText IS NOT NULL AND b.unixReviewTime IS NOT NULL
  GROUP BY w.work_id, b.reviewerID, b.unixReviewTime, b.reviewText
)
SELECT reviewerID, unixReviewTime, reviewText, asins, CAST(len(asins) AS INTEGER) AS editions, rows
FROM g
WHERE len(asins) > 1
