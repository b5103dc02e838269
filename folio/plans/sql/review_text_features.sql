WITH valid AS (
  SELECT *, lower(regexp_replace(regexp_replace(reviewText, '<[^>]*>', '', 'g'),
                                 '[^a-zA-Z0-9 \t\n\x0B\f\r]', ' ', 'g')) AS clean_text
  FROM book_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 10 AND overall IS NOT NULL AND NOT isnan(overall)
)
SELECT _c0, asin, helpful, overall, reviewText, reviewTime, reviewerID, reviewerName, summary, unixReviewTime,
       CAST(trunc(overall) AS INTEGER) AS rating,
       clean_text,
       CAST(length(clean_text) AS INTEGER) AS text_length,
       CAST(len(regexp_split_to_array(clean_text, '[ \t\n\x0B\f\r]+')) AS INTEGER) AS word_count,
       CAST(length(reviewText) - length(replace(reviewText, '!', '')) AS INTEGER) AS exclamation_count,
       CAST(length(reviewText) - length(replace(reviewText, '?', '')) AS INTEGER) AS question_count,
       CAST(month(try_strptime(reviewTime, '%m %d, %Y')) AS INTEGER) AS review_month
FROM valid
