SELECT log_id, feature_service, batch_size, request_timestamp,
    (row_number() OVER (PARTITION BY feature_service, batch_size ORDER BY request_timestamp NULLS LAST, log_id))::INTEGER
        AS sample_no,
    left(error, 100) AS error_text
FROM {{logged_requests}}
WHERE success IS NOT TRUE AND error <> ''
QUALIFY sample_no <= 5
