WITH v AS (
  SELECT reviewText, overall,
         TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 1) AS BIGINT) AS a,
         TRY_CAST(regexp_extract(helpful, '\[(\d+), (\d+)\]', 2) AS BIGINT) AS b
  FROM book_reviews
), voted AS (
  SELECT *, lower(regexp_replace(regexp_replace(reviewText, '<[^>]*>', '', 'g'),
                                 '[^a-zA-Z0-9 \t\n\x0B\f\r]', ' ', 'g')) AS clean
  FROM v WHERE b >= 5
)
SELECT CAST(least(floor(CAST(a AS DOUBLE) / CAST(b AS DOUBLE) * 4), 4) AS INTEGER) AS band,
       CAST(count(*) AS BIGINT) AS reviews,
       avg(length(reviewText)) AS avg_text_length,
       avg(len(regexp_split_to_array(clean, '[ \t\n\x0B\f\r]+'))) AS avg_word_count,
       avg(CASE WHEN overall = 1.0 OR overall = 5.0 THEN 1 ELSE 0 END) AS extreme_share
FROM voted
GROUP BY 1
