WITH transactions AS {{stream_transaction_ingest}}
SELECT t.transaction_id, t.customer_id, t.event_timestamp,
    count(*) FILTER (known.event_timestamp > t.event_timestamp - INTERVAL 1 HOUR) AS txn_count_last_hour,
    count(known.transaction_id) AS txn_count_last_24h
FROM transactions AS t
LEFT JOIN transactions AS known
    ON known.customer_id = t.customer_id
    AND (known.received_at, known.message_id) < (t.received_at, t.message_id)
    AND known.event_timestamp > t.event_timestamp - INTERVAL 24 HOUR AND known.event_timestamp < t.event_timestamp
GROUP BY ALL
