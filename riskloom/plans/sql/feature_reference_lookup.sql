SELECT request_id, customer_id,
    age AS customer_profile_features__age, gender AS customer_profile_features__gender,
    state AS customer_profile_features__state, region_risk_zone AS customer_profile_features__region_risk_zone,
    customer_tenure_months AS customer_profile_features__customer_tenure_months,
    loyalty_tier AS customer_profile_features__loyalty_tier,
    credit_score AS customer_credit_features__credit_score,
    credit_score_tier AS customer_credit_features__credit_score_tier,
    insurance_score AS customer_credit_features__insurance_score,
    bankruptcy_flag AS customer_credit_features__bankruptcy_flag,
    overall_risk_score::FLOAT AS customer_risk_features__overall_risk_score,
    claims_risk_score::FLOAT AS customer_risk_features__claims_risk_score,
    num_claims_3y AS customer_risk_features__num_claims_3y, risk_segment AS customer_risk_features__risk_segment,
    underwriting_tier AS customer_risk_features__underwriting_tier
FROM quote_requests
LEFT JOIN {{current_profiles}} USING (customer_id)
LEFT JOIN {{tiered_credit}} USING (customer_id)
LEFT JOIN {{tiered_risk}} USING (customer_id)
