WITH rows AS (
  SELECT reviewerID AS k,
         CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r,
         CASE WHEN TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) IS NULL
                OR TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) = 0 THEN 0.0
              ELSE CAST(TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 1) AS BIGINT) AS DOUBLE)
                   / CAST(TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) AS DOUBLE) END AS hr
  FROM book_reviews
  WHERE reviewerID IS NOT NULL
), g AS (
  SELECT k, CAST(count(*) AS BIGINT) AS review_count, avg(r) AS avg_rating, avg(hr) AS avg_helpful_ratio
  FROM rows GROUP BY k
)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, k ASC) AS INTEGER) AS position,
       k AS reviewerID, review_count, avg_rating, avg_helpful_ratio
FROM g
ORDER BY review_count DESC, k ASC
LIMIT 100
