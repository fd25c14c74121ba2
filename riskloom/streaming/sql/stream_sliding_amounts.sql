WITH copies AS (
    SELECT *, amount::VARCHAR::DECIMAL(25, 2) AS cents,
        date_trunc('hour', event_timestamp) - to_hours(unnest(range(24))) AS window_start
    FROM {{stream_transaction_ingest}}
)
SELECT customer_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS transaction_count,
    sum(cents)::DECIMAL(25, 2) AS amount_sum, avg(cents) AS amount_avg
FROM copies
WHERE received_at <= window_end + INTERVAL 5 MINUTE
GROUP BY ALL
