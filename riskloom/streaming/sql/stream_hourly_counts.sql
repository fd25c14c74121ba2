SELECT customer_id, date_trunc('hour', event_timestamp) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS transaction_count
FROM {{stream_transaction_ingest}}
WHERE received_at <= window_end + INTERVAL 5 MINUTE
GROUP BY ALL
