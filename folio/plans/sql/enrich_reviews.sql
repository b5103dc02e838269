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
