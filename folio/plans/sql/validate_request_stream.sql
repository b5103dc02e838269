SELECT DISTINCT request_id, batch_id, received_at,
       CASE WHEN text IS NULL THEN 'null_text' ELSE 'empty_text' END AS reject_reason
FROM review_requests
WHERE text IS NULL OR (text = '' AND batch_id IS NULL)
