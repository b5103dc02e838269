WITH days AS (
  SELECT reviewerID, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day,
         count(*) AS n,
         sum(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS rating_sum,
         count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS rated
  FROM book_reviews
  WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL
  GROUP BY 1, 2
), flagged AS (
  SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY reviewerID ORDER BY day) <= 30 THEN 0 ELSE 1 END AS starts
  FROM days
), numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY reviewerID ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
  FROM flagged
)
SELECT reviewerID, session_no, min(day) AS first_day, max(day) AS last_day,
       CAST(sum(n) AS BIGINT) AS reviews, sum(rating_sum) / sum(rated) AS avg_rating
FROM numbered
GROUP BY reviewerID, session_no
