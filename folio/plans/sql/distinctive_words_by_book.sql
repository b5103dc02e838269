WITH rows AS (
  SELECT DISTINCT * FROM book_reviews
  WHERE length(reviewText) > 10 AND overall IS NOT NULL AND NOT isnan(overall) AND asin IS NOT NULL
), reviews AS (
  SELECT r.asin, coalesce('work ' || e.work_id, 'asin ' || r.asin) AS book,
         list_distinct(regexp_extract_all(lower(r.reviewText), '[\p{L}\p{N}_]{2,}')) AS words
  FROM rows r LEFT JOIN book_editions e ON e.asin = r.asin
), books AS (
  SELECT book, min(asin) AS asin, count(*) AS reviews FROM reviews GROUP BY book
), mentions AS (
  SELECT book, unnest(words) AS word FROM reviews
), per_book AS (
  SELECT book, word, count(*) AS m FROM mentions GROUP BY book, word
), everywhere AS (
  SELECT word, sum(m) AS d FROM per_book GROUP BY word
), weighed AS (
  SELECT b.book, b.asin, p.word, p.m, b.reviews,
         p.m * ln((p.m / b.reviews) / (e.d / (SELECT count(*) FROM reviews))) AS weight
  FROM per_book p JOIN books b USING (book) JOIN everywhere e USING (word)
  WHERE p.m >= 2 AND p.m * (SELECT count(*) FROM reviews) > e.d * b.reviews
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book ORDER BY weight DESC, word) AS position FROM weighed
)
SELECT asin, CAST(position AS INT) AS position, word, CAST(m AS BIGINT) AS mentions,
       CAST(reviews AS BIGINT) AS reviews, weight
FROM ranked WHERE position <= 10
