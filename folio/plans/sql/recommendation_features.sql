WITH enriched AS (
  WITH parsed AS (
    SELECT asin, overall, reviewText, reviewTime, reviewerID, summary, unixReviewTime,
           TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 1) AS BIGINT) AS a,
           TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) AS b,
           coalesce(regexp_matches(helpful, '\[(\d+), (\d+)\]'), false) AS matched,
           CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r
    FROM book_reviews
  ), rows AS (
    SELECT *,
           CASE WHEN b IS NULL OR b = 0 THEN 0.0 ELSE CAST(a AS DOUBLE) / CAST(b AS DOUBLE) END AS helpful_ratio,
           DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS review_timestamp
    FROM parsed
  )
  SELECT asin, overall, reviewText, reviewTime, reviewerID, summary, helpful_ratio, review_timestamp,
         CAST(DATE '2025-01-01' - review_timestamp AS INTEGER) AS days_since_review,
         coalesce(regexp_replace(lower(reviewText), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '') AS reviewText_clean,
         CAST(length(reviewText) AS INTEGER) AS reviewText_len,
         coalesce(regexp_replace(lower(summary), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '') AS summary_clean,
         CAST(length(summary) AS INTEGER) AS summary_len,
         avg(r) OVER (PARTITION BY asin) AS asin_overall_avg,
         avg(r) OVER (PARTITION BY reviewerID) AS reviewerID_overall_avg,
         CAST(count(CASE WHEN matched THEN 1 END) OVER (PARTITION BY asin) AS BIGINT) AS asin_total_votes_count,
         avg(helpful_ratio) OVER (PARTITION BY reviewerID) AS reviewerID_helpful_ratio_avg
  FROM rows
), ratio AS (
  SELECT asin AS k_asin, reviewerID AS k_rev,
         CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r,
         CASE WHEN TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) IS NULL
                OR TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) = 0 THEN 0.0
              ELSE CAST(TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 1) AS BIGINT) AS DOUBLE)
                   / CAST(TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) AS DOUBLE) END AS hr
  FROM book_reviews
), users AS (
  SELECT k_rev,
         round_even(round(avg(r) * 1000, 6), 0) / 1000 AS user_avg_rating,
         CAST(count(r) AS BIGINT) AS user_review_count,
         round_even(round(stddev_samp(r) * 1000, 6), 0) / 1000 AS user_rating_std,
         round_even(round(avg(hr) * 1000, 6), 0) / 1000 AS user_helpful_ratio
  FROM ratio WHERE k_rev IS NOT NULL GROUP BY k_rev
), items AS (
  SELECT k_asin,
         round_even(round(avg(r) * 1000, 6), 0) / 1000 AS item_avg_rating,
         CAST(count(r) AS BIGINT) AS item_review_count,
         round_even(round(stddev_samp(r) * 1000, 6), 0) / 1000 AS item_rating_std,
         round_even(round(avg(hr) * 1000, 6), 0) / 1000 AS item_helpful_ratio
  FROM ratio WHERE k_asin IS NOT NULL GROUP BY k_asin
)
SELECT e.*,
       CASE WHEN e.overall >= 4 AND NOT isnan(e.overall) THEN 1 ELSE 0 END AS sentiment,
       CAST(coalesce(length(e.reviewText), 0) AS INTEGER) AS review_length,
       CAST(coalesce(length(e.summary), 0) AS INTEGER) AS summary_length,
       CASE WHEN e.summary IS NOT NULL THEN 1 ELSE 0 END AS has_summary,
       CASE WHEN e.overall = 1.0 OR e.overall = 5.0 THEN 1 ELSE 0 END AS is_extreme_rating,
       u.user_avg_rating, u.user_review_count, u.user_rating_std, u.user_helpful_ratio,
       i.item_avg_rating, i.item_review_count, i.item_rating_std, i.item_helpful_ratio
FROM enriched e
LEFT JOIN users u ON e.reviewerID = u.k_rev
LEFT JOIN items i ON e.asin = i.k_asin
