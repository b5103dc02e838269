SELECT _c0, asin, helpful, overall, reviewText, reviewTime, reviewerID, reviewerName, summary, unixReviewTime
FROM book_reviews
WHERE reviewText IS NOT NULL
