WITH streamed AS {{stream_transaction_ingest}},
customer_transactions AS (
    SELECT DISTINCT transaction_id, customer_id, amount::DOUBLE AS amount, event_timestamp, 'history' AS origin, risk_score
    FROM main.customer_transactions
    UNION ALL
    SELECT transaction_id, customer_id, amount, event_timestamp, 'stream', NULL
    FROM streamed ANTI JOIN main.customer_transactions USING (transaction_id)
)
SELECT t.*, is_first_transaction, minutes_since_last_txn, txn_count_last_hour, txn_count_last_24h, fraud_risk_score
FROM customer_transactions AS t
SEMI JOIN streamed USING (transaction_id)
JOIN {{transaction_recency}} USING (transaction_id)
JOIN {{transaction_velocity}} USING (transaction_id)
LEFT JOIN {{current_risk}} AS r ON r.customer_id = t.customer_id
