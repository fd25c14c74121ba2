WITH claims AS {{current_claims}}
SELECT claim_id, c.customer_id, c.event_timestamp, siu_referral, coverage_amount, deductible, network_status,
    fraud_risk_score AS provider_fraud_risk, overall_health_score, smoker_status,
    (SELECT count(*) FROM claims WHERE customer_id = c.customer_id AND event_timestamp < c.event_timestamp) AS prior_claims
FROM claims AS c
LEFT JOIN LATERAL (
    FROM policy_details WHERE policy_id = c.policy_id AND event_timestamp <= c.event_timestamp
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    FROM provider_network WHERE provider_id = c.provider_id AND event_timestamp <= c.event_timestamp
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    FROM lab_results
    WHERE customer_id = c.customer_id AND event_timestamp BETWEEN c.event_timestamp - INTERVAL 7 DAY AND c.event_timestamp
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
) ON true
