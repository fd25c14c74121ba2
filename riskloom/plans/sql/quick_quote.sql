SELECT request_id, customer_id, age, state, region_risk_zone, credit_score, overall_risk_score, quote.*
FROM {{priced_requests}}
