SELECT DISTINCT ON (id) id AS transaction_id, customer_id, amount, kind AS transaction_type, detail AS merchant_category,
    event_timestamp, message_id, received_at
FROM {{parsed_messages}}
WHERE topic = 'transactions' AND reason IS NULL
ORDER BY received_at, message_id
