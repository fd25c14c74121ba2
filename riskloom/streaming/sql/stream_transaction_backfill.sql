SELECT DISTINCT transaction_id, event_timestamp, customer_id, amount::DOUBLE AS amount, transaction_type,
    merchant_category, channel, 'history' AS origin
FROM customer_transactions
UNION ALL
SELECT transaction_id, event_timestamp, customer_id, amount, transaction_type, merchant_category, NULL, 'stream'
FROM {{stream_transaction_ingest}} ANTI JOIN customer_transactions USING (transaction_id, event_timestamp)
