SELECT request_id, q.customer_id, request_timestamp, age, state, region_risk_zone, p.event_timestamp AS profile_time,
    credit_score, insurance_score, c.event_timestamp AS credit_time,
    overall_risk_score, num_claims_3y, r.event_timestamp AS risk_time
FROM quote_requests AS q
LEFT JOIN LATERAL (
    FROM customer_profiles
    WHERE customer_id = q.customer_id AND event_timestamp BETWEEN request_timestamp - INTERVAL 1 DAY AND request_timestamp
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
) AS p ON true
LEFT JOIN LATERAL (
    FROM customer_credit_data
    WHERE customer_id = q.customer_id AND event_timestamp BETWEEN request_timestamp - INTERVAL 1 HOUR AND request_timestamp
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
) AS c ON true
LEFT JOIN LATERAL (
    FROM customer_risk_metrics
    WHERE customer_id = q.customer_id AND event_timestamp BETWEEN request_timestamp - INTERVAL 1 HOUR AND request_timestamp
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
) AS r ON true
