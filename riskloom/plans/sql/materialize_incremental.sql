SELECT DISTINCT ON (customer_id) customer_id, row_id, credit_score, insurance_score, event_timestamp,
    CASE WHEN known_at <= TIMESTAMP '2025-06-01' THEN 1 WHEN known_at <= TIMESTAMP '2025-06-16' THEN 2 ELSE 3 END AS run_no
FROM (SELECT *, greatest(event_timestamp, created_at) AS known_at FROM customer_credit_data)
WHERE known_at <= TIMESTAMP '2025-07-01'
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
