WITH docs AS (
  SELECT row_number() OVER () AS doc,
         list_filter(regexp_extract_all(lower(reviewText), '[\p{L}\p{N}_]{2,}'),
                     lambda x: NOT list_contains({stop_words}, x)) AS tokens
  FROM book_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 10 AND overall IS NOT NULL AND NOT isnan(overall)
), terms AS (
  SELECT doc, unnest(list_concat(tokens, list_transform(generate_series(1, len(tokens) - 1),
                                                       lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS term
  FROM docs
), stats AS (
  SELECT term, count(DISTINCT doc) AS doc_freq, count(*) AS total_count FROM terms GROUP BY term
), kept AS (
  SELECT * FROM stats WHERE doc_freq >= 2 ORDER BY total_count DESC, term ASC LIMIT 5000
)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
       CAST(doc_freq AS BIGINT) AS doc_freq, CAST(total_count AS BIGINT) AS total_count
FROM kept
