-- The answers of the claims service without the centrality, which is iterative, and the log_id, whose form is free.
WITH lab_results AS (FROM main.lab_results WHERE event_timestamp <= TIMESTAMP '2025-07-01')
SELECT message_id, m.id AS claim_id, m.customer_id, c.provider_id, fraud_score, total_claims_lifetime, claims_count_1y,
    suspicious_claim_ratio, overall_health_score, claims_volume_monthly, billing_anomaly_score, referral_count_to
FROM {{parsed_messages}} AS m
LEFT JOIN (FROM {{current_claims}} WHERE event_timestamp <= TIMESTAMP '2025-07-01') AS c ON c.claim_id = m.id
LEFT JOIN {{claim_aggregates}} AS a ON a.customer_id = m.customer_id
LEFT JOIN {{current_labs}} AS l ON l.customer_id = m.customer_id
LEFT JOIN {{provider_features}} AS p ON p.provider_id = c.provider_id
WHERE topic = 'claims' AND reason IS NULL
