SELECT transaction_id, t.customer_id, t.event_timestamp, amount, is_fraud,
    overall_risk_score, fraud_risk_score, r.event_timestamp AS risk_time, credit_score, c.event_timestamp AS credit_time
FROM (SELECT DISTINCT * FROM customer_transactions) AS t
LEFT JOIN LATERAL (
    FROM customer_risk_metrics WHERE customer_id = t.customer_id AND event_timestamp <= t.event_timestamp
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
) AS r ON true
LEFT JOIN LATERAL (
    FROM customer_credit_data WHERE customer_id = t.customer_id AND event_timestamp <= t.event_timestamp
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
) AS c ON true
