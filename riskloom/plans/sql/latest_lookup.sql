SELECT request_id, customer_id, event_timestamp IS NOT NULL AS found, age, gender, marital_status, occupation, state,
    region_risk_zone, customer_tenure_months, num_policies, credit_score, credit_score_tier, insurance_score,
    bankruptcy_flag, overall_risk_score, claims_risk_score, fraud_risk_score, num_claims_3y, avg_claim_amount,
    late_payments_1y, risk_segment, underwriting_tier
FROM quote_requests LEFT JOIN {{served_customers}} USING (customer_id)
