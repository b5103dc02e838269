WITH labels AS (
  SELECT CAST(trunc(overall) AS INTEGER) AS rating
  FROM book_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 10 AND overall IS NOT NULL AND NOT isnan(overall)
), counts AS (
  SELECT rating, count(*) AS c FROM labels GROUP BY rating
)
SELECT rating, CAST(c AS BIGINT) AS rows,
       CAST((SELECT sum(c) FROM counts) AS DOUBLE) / ((SELECT count(*) FROM counts) * c) AS weight
FROM counts
