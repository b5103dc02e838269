WITH works AS (
  SELECT asin, min(asin) OVER (PARTITION BY work_id) AS work_id, count(*) OVER (PARTITION BY work_id) AS editions
  FROM (SELECT DISTINCT asin, work_id FROM book_editions WHERE work_id IS NOT NULL)
), rows AS (
  SELECT coalesce(w.work_id, b.asin) AS work_id, b.asin, b.reviewerID, b.unixReviewTime, b.reviewText,
         CASE WHEN isnan(b.overall) THEN NULL ELSE b.overall END AS r,
         CASE WHEN TRY_CAST(regexp_extract(b.helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) IS NULL
                OR TRY_CAST(regexp_extract(b.helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) = 0 THEN 0.0
              ELSE CAST(TRY_CAST(regexp_extract(b.helpful, '\[(\d+), (\d+)\]', 1) AS BIGINT) AS DOUBLE)
                   / CAST(TRY_CAST(regexp_extract(b.helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) AS DOUBLE) END AS hr
  FROM book_reviews b LEFT JOIN works w ON b.asin = w.asin
  WHERE b.asin IS NOT NULL
), per_review AS (
  SELECT work_id, count(*) AS n, avg(r) AS r, avg(hr) AS hr
  FROM rows GROUP BY work_id, reviewerID, unixReviewTime, reviewText
), editions AS (
  SELECT work_id, CAST(count(DISTINCT asin) AS BIGINT) AS editions FROM rows GROUP BY work_id
)
SELECT p.work_id, e.editions, CAST(sum(p.n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS reviews,
       avg(p.r) AS avg_rating, avg(p.hr) AS avg_helpful_ratio
FROM per_review p JOIN editions e ON p.work_id = e.work_id
GROUP BY p.work_id, e.editions
