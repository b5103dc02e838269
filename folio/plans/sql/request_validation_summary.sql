WITH rows AS (
  SELECT request_id, batch_id,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS DATE) AS day,
         CASE WHEN text IS NULL THEN 'null_text'
              WHEN text = '' AND batch_id IS NULL THEN 'empty_text' ELSE 'valid' END AS status
  FROM review_requests
), per_request AS (
  SELECT day, status, request_id, count(*) AS n, max(CASE WHEN batch_id IS NULL THEN 1 ELSE 0 END) AS single
  FROM rows GROUP BY day, status, request_id
)
SELECT day, status, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(CASE WHEN single = 1 THEN 1 END) AS BIGINT) AS single_requests,
       CAST(count(CASE WHEN n > 1 THEN 1 END) AS BIGINT) AS redelivered
FROM per_request
GROUP BY day, status
