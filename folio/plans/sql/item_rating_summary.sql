SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS asin_overall_avg,
       CAST(count(*) AS BIGINT) AS asin_total_votes_count
FROM book_reviews
GROUP BY asin
