SELECT DISTINCT t.*, txn_count_last_hour, txn_count_last_24h, is_first_transaction, minutes_since_last_txn
FROM customer_transactions AS t
JOIN {{transaction_recency}} USING (transaction_id)
JOIN {{transaction_velocity}} USING (transaction_id)
