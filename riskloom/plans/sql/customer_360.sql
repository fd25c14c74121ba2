SELECT request_id, q.customer_id, q.policy_id, age, state, loyalty_tier, credit_score, overall_risk_score,
    overall_health_score, smoker_status, p.policy_type, coverage_amount, deductible, p.customer_id AS policy_holder_id,
    (SELECT count(*) FROM {{current_claims}} WHERE customer_id = q.customer_id) AS claim_count
FROM quote_requests AS q
LEFT JOIN {{current_profiles}} USING (customer_id)
LEFT JOIN {{current_credit}} USING (customer_id)
LEFT JOIN {{current_risk}} USING (customer_id)
LEFT JOIN {{current_labs}} USING (customer_id)
LEFT JOIN {{current_policies}} AS p USING (policy_id)
