SELECT * REPLACE (
    annual_income::DOUBLE AS annual_income, debt_to_income_ratio::FLOAT AS debt_to_income_ratio,
    payment_history_score::FLOAT AS payment_history_score, overall_risk_score::FLOAT AS overall_risk_score,
    claims_risk_score::FLOAT AS claims_risk_score, fraud_risk_score::FLOAT AS fraud_risk_score,
    churn_risk_score::FLOAT AS churn_risk_score, total_claims_amount_1y::DOUBLE AS total_claims_amount_1y,
    avg_claim_amount::DOUBLE AS avg_claim_amount
)
FROM {{customer_consolidated}}
