SELECT CAST(trunc(overall) AS INTEGER) AS rating, CAST(count(*) AS BIGINT) AS count
FROM book_reviews
WHERE reviewText IS NOT NULL AND length(reviewText) > 10 AND overall IS NOT NULL AND NOT isnan(overall)
GROUP BY 1
ORDER BY 1
