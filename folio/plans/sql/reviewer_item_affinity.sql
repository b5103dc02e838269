WITH rows AS (
  SELECT DISTINCT * FROM book_reviews WHERE reviewerID IS NOT NULL
), per_book AS (
  SELECT r.reviewerID, r.asin IS NOT NULL AS listed, e.work_id,
         CASE WHEN e.work_id IS NULL THEN r.asin END AS single, count(*) AS n
  FROM rows r LEFT JOIN book_editions e ON e.asin = r.asin
  GROUP BY ALL
)
SELECT reviewerID,
       CAST(sum(n) AS BIGINT) AS reviews,
       CAST(sum(CASE WHEN listed AND n > 1 THEN n ELSE 0 END) AS BIGINT) AS repeat_reviews,
       CAST(sum(CASE WHEN listed AND n > 1 THEN n ELSE 0 END) AS DOUBLE) / sum(n) AS affinity
FROM per_book
GROUP BY reviewerID
