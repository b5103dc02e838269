WITH valid AS (
  SELECT CAST(length(lower(regexp_replace(regexp_replace(reviewText, '<[^>]*>', '', 'g'),
                                          '[^a-zA-Z0-9 \t\n\x0B\f\r]', ' ', 'g'))) AS INTEGER) AS text_length
  FROM book_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 10 AND overall IS NOT NULL AND NOT isnan(overall)
)
SELECT avg(text_length) AS avg_length, min(text_length) AS min_length, max(text_length) AS max_length,
       stddev_samp(text_length) AS std_length
FROM valid
