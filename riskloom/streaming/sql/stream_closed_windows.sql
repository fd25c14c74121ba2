-- The result of one run over all messages, however they are cut into files and batches.
WITH firsts AS (
    SELECT DISTINCT ON (id)
        *, date_trunc('hour', event_timestamp) AS window_start, amount::VARCHAR::DECIMAL(25, 2) AS cents
    FROM {{parsed_messages}}
    WHERE topic = 'transactions' AND reason IS NULL AND event_timestamp >= TIMESTAMP '1970-01-01'
        AND event_timestamp <= received_at + INTERVAL 5 MINUTE
    ORDER BY received_at, message_id
)
SELECT customer_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transaction_count,
    sum(cents)::DECIMAL(25, 2) AS amount_sum, avg(cents) AS amount_avg
FROM firsts
WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 5 MINUTE FROM firsts)
    AND received_at <= window_end + INTERVAL 5 MINUTE
GROUP BY ALL
