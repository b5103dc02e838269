WITH rows AS (
  SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS month,
         CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r
  FROM book_reviews
  WHERE unixReviewTime IS NOT NULL
)
SELECT CAST(month AS DATE) AS month, CAST(count(*) AS BIGINT) AS reviews, CAST(count(r) AS BIGINT) AS rated,
       avg(r) AS avg_rating,
       avg(CASE WHEN r IS NULL THEN NULL WHEN r >= 4 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM rows
GROUP BY 1
