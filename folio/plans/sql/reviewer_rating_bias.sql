WITH rows AS (
  SELECT asin, reviewerID, overall AS r
  FROM book_reviews
  WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
), items AS (
  SELECT asin, sum(r) AS s, count(*) AS n FROM rows GROUP BY asin
)
SELECT reviewerID, CAST(count(*) AS BIGINT) AS reviews, avg(r - (s - r) / (n - 1)) AS avg_bias
FROM rows JOIN items USING (asin)
WHERE n > 1
GROUP BY reviewerID
