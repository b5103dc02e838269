WITH rows AS (
  SELECT asin AS k,
         CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r,
         CASE WHEN TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) IS NULL
                OR TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) = 0 THEN 0.0
              ELSE CAST(TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 1) AS BIGINT) AS DOUBLE)
                   / CAST(TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) AS DOUBLE) END AS hr
  FROM book_reviews
  WHERE asin IS NOT NULL
), g AS (
  SELECT k, avg(r) AS m, count(r) AS c, stddev_samp(r) AS s, avg(hr) AS h FROM rows GROUP BY k
)
SELECT k AS asin,
       round_even(round(m * 1000, 6), 0) / 1000 AS item_avg_rating,
       CAST(c AS BIGINT) AS item_review_count,
       round_even(round(s * 1000, 6), 0) / 1000 AS item_rating_std,
       round_even(round(h * 1000, 6), 0) / 1000 AS item_helpful_ratio
FROM g
