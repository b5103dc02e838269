SELECT _c0, regexp_replace(lower(reviewText), '<[^>]+>|[^a-z0-9_ \t\n\x0B\f\r]', ' ', 'g') AS reviewText_clean
FROM book_reviews
