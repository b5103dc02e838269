WITH works AS (
  SELECT asin, min(asin) OVER (PARTITION BY work_id) AS work_id, count(*) OVER (PARTITION BY work_id) AS editions
  FROM (SELECT DISTINCT asin, work_id FROM book_editions WHERE work_id IS NOT NULL)
), rows AS (
  SELECT coalesce(w.work_id, b.asin) AS work_id, b.reviewerID, b.unixReviewTime, b.reviewText,
         CASE WHEN isnan(b.overall) THEN NULL ELSE b.overall END AS r
  FROM book_reviews b LEFT JOIN works w ON b.asin = w.asin
  WHERE b.asin IS NOT NULL AND b.unixReviewTime IS NOT NULL
), per_review AS (
  SELECT work_id, unixReviewTime, avg(r) AS r
  FROM rows GROUP BY work_id, reviewerID, unixReviewTime, reviewText
)
SELECT work_id,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS reviews, avg(r) AS avg_rating
FROM per_review
GROUP BY 1, 2
