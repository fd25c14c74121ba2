SELECT DISTINCT ON (customer_id) customer_id, transaction_id, amount, merchant_category, event_timestamp,
    count(*) OVER (PARTITION BY customer_id) AS history_rows
FROM (SELECT DISTINCT * FROM customer_transactions)
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, transaction_id DESC
