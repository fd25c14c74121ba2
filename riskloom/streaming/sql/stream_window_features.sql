WITH past AS (
    SELECT DISTINCT transaction_id, customer_id, event_timestamp,
        date_trunc('hour', event_timestamp - INTERVAL 5 MINUTE) AS window_end
    FROM customer_transactions
)
SELECT transaction_id, customer_id, event_timestamp, coalesce(hourly.transaction_count, 0) AS transaction_count_1h,
    daily.amount_sum AS amount_sum_24h, daily.amount_avg AS amount_avg_24h
FROM past
LEFT JOIN {{stream_hourly_counts}} AS hourly USING (customer_id, window_end)
LEFT JOIN {{stream_sliding_amounts}} AS daily USING (customer_id, window_end)
