WITH q AS (
  SELECT asin,
         CAST(date_trunc('quarter', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS DATE) AS quarter,
         CAST(count(*) AS BIGINT) AS reviews,
         avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_rating
  FROM book_reviews
  WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
  GROUP BY 1, 2
)
SELECT asin, quarter, reviews, avg_rating,
       lag(avg_rating) OVER (PARTITION BY asin ORDER BY quarter) AS prev_avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY asin ORDER BY quarter) AS rating_change
FROM q
