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
  SELECT k, avg(r) AS m, count(r) AS c, stddev_samp(r) AS s, avg(hr) AS h FROM rows GROUP BY k
)
SELECT k AS reviewerID,
       round_even(m * 1000, 0) / 1000 AS user_avg_rating,
       CAST(c AS BIGINT) AS user_review_count,
       round_even(s * 1000, 0) / 1000 AS user_rating_std,
       round_even(h * 1000, 0) / 1000 AS user_helpful_ratio
FROM g
