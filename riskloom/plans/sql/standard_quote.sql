SELECT request_id, customer_id, age, gender, state, region_risk_zone, credit_score, insurance_score,
    overall_risk_score, claims_risk_score, num_claims_3y, customer_tenure_months, quote.*
FROM {{priced_requests}}
