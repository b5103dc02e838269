WITH t AS (
  SELECT _c0,
         list_filter(regexp_extract_all(lower(reviewText), '[\p{L}\p{N}_]{2,}'),
                     lambda x: NOT list_contains({stop_words}, x)) AS tokens
  FROM book_reviews
  WHERE reviewText IS NOT NULL
)
SELECT _c0,
       list_concat(tokens, list_transform(generate_series(1, len(tokens) - 1),
                                          lambda i: tokens[i] || ' ' || tokens[i + 1])) AS terms
FROM t
