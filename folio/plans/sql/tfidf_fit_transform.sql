WITH docs AS (
  SELECT row_number() OVER () AS doc, _c0,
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
), vocab AS (
  SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
         ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + doc_freq)) + 1.0 AS idf
  FROM kept
), weights AS (
  SELECT t.doc, v.term_index, count(*) * v.idf AS w
  FROM terms t JOIN vocab v ON t.term = v.term
  GROUP BY t.doc, v.term_index, v.idf
), normed AS (
  SELECT doc, term_index, w / sqrt(sum(w * w) OVER (PARTITION BY doc)) AS weight FROM weights
)
SELECT d._c0,
       coalesce((SELECT list(struct_pack(term_index := CAST(n.term_index AS INTEGER), weight := n.weight)
                             ORDER BY n.term_index)
                 FROM normed n WHERE n.doc = d.doc), []) AS features
FROM docs d
