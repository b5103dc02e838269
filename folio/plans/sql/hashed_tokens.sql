WITH valid AS (
  SELECT _c0, lower(lower(regexp_replace(regexp_replace(reviewText, '<[^>]*>', '', 'g'),
                                         '[^a-zA-Z0-9 \t\n\x0B\f\r]', ' ', 'g'))) AS t
  FROM book_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 10 AND overall IS NOT NULL AND NOT isnan(overall)
), split AS (
  SELECT _c0, t, regexp_split_to_array(t, '[ \t\n\x0B\f\r]') AS parts FROM valid
), words AS (
  SELECT _c0,
         CASE WHEN t = '' THEN ['']
              ELSE list_slice(parts, 1, coalesce(list_max(list_transform(range(1, len(parts) + 1),
                                                  lambda i: CASE WHEN parts[i] <> '' THEN i END)), 0))
         END AS words
  FROM split
)
SELECT _c0, words, list_filter(words, lambda w: NOT list_contains({spark_stop_words}, w)) AS filtered_words
FROM words
