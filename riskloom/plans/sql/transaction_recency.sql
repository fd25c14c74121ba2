SELECT transaction_id, customer_id, event_timestamp, row_number() OVER in_order = 1 AS is_first_transaction,
    (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_order)) // 60000000 AS minutes_since_last_txn
FROM (SELECT DISTINCT * FROM customer_transactions)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_timestamp, transaction_id)
