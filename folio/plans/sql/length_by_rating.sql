WITH valid AS (
  SELECT *, lower(regexp_replace(regexp_replace(reviewText, '<[^>]*>', '', 'g'),
                                 '[^a-zA-Z0-9 \t\n\x0B\f\r]', ' ', 'g')) AS clean_text
  FROM book_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 10 AND overall IS NOT NULL AND NOT isnan(overall)
)
SELECT CAST(trunc(overall) AS INTEGER) AS rating,
       CAST(count(*) AS BIGINT) AS reviews,
       avg(length(clean_text)) AS avg_text_length,
       avg(len(regexp_split_to_array(clean_text, '[ \t\n\x0B\f\r]+'))) AS avg_word_count,
       avg(length(reviewText) - length(replace(reviewText, '!', ''))) AS avg_exclamations,
       avg(length(reviewText) - length(replace(reviewText, '?', ''))) AS avg_questions
FROM valid
GROUP BY 1
