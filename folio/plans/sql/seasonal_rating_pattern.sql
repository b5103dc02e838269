WITH d AS (
  SELECT DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day,
         CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r
  FROM book_reviews
  WHERE unixReviewTime IS NOT NULL
)
SELECT CAST(month(day) AS INTEGER) AS month_of_year, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(r) AS BIGINT) AS rated, avg(r) AS avg_rating, CAST(count(DISTINCT year(day)) AS BIGINT) AS years
FROM d
GROUP BY 1
