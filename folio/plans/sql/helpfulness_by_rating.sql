WITH rows AS (
  SELECT CAST(trunc(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS INTEGER) AS rating,
         TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 1) AS BIGINT) AS a,
         TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) AS b,
         coalesce(regexp_matches(helpful, '\[(\d+), (\d+)\]'), false) AS matched
  FROM book_reviews
)
SELECT rating, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(CASE WHEN matched AND b > 0 THEN 1 END) AS BIGINT) AS voted,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS total_votes,
       avg(CASE WHEN b IS NULL OR b = 0 THEN 0.0 ELSE CAST(a AS DOUBLE) / CAST(b AS DOUBLE) END) AS avg_helpful_ratio
FROM rows
GROUP BY rating
