-- The key and times of every row of the seven history tables, with its view's time to live.
SELECT 'customer_profiles' AS source_table, customer_id AS entity_key, row_id, event_timestamp, created_at,
    INTERVAL 1 DAY AS ttl, age::DOUBLE AS watched
FROM customer_profiles
UNION ALL
SELECT 'customer_credit_data', customer_id, row_id, event_timestamp, created_at, INTERVAL 1 HOUR, credit_score
FROM customer_credit_data
UNION ALL
SELECT 'customer_risk_metrics', customer_id, row_id, event_timestamp, created_at, INTERVAL 1 HOUR, overall_risk_score
FROM customer_risk_metrics
UNION ALL
SELECT 'lab_results', customer_id, row_id, event_timestamp, created_at, INTERVAL 7 DAY, overall_health_score
FROM lab_results
UNION ALL
SELECT 'policy_details', policy_id, row_id, event_timestamp, created_at, INTERVAL 1 DAY, NULL FROM policy_details
UNION ALL
SELECT 'claims_history', claim_id, row_id, event_timestamp, created_at, INTERVAL 7 DAY, NULL FROM claims_history
UNION ALL
SELECT 'provider_network', provider_id, row_id, event_timestamp, created_at, INTERVAL 1 DAY, NULL FROM provider_network
