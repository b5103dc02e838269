SELECT request_id, batch_id,
       CASE WHEN text IS NULL THEN 'null_text'
            WHEN text = '' AND batch_id IS NULL THEN 'empty_text' END AS reject_reason
FROM review_requests
