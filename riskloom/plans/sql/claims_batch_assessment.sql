SELECT claim_id, customer_id, claim_type, claim_amount_requested, claim_status, fraud_score, total_claims_lifetime,
    claims_count_1y, claims_count_3y, total_claims_amount_1y, avg_claim_amount, fraud_claims_count,
    suspicious_claim_ratio, avg_settlement_days
FROM {{current_claims}} LEFT JOIN {{claim_aggregates}} USING (customer_id)
