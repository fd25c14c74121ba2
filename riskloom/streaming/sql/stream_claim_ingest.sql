SELECT DISTINCT ON (id) id AS claim_id, customer_id, amount AS claim_amount_requested, kind AS claim_type,
    detail AS claim_status, event_timestamp, count(DISTINCT event_timestamp) OVER (PARTITION BY id) AS event_count
FROM {{parsed_messages}}
WHERE topic = 'claims' AND reason IS NULL
ORDER BY event_timestamp DESC, received_at DESC, message_id DESC
