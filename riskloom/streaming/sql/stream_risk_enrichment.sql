SELECT transaction_id, customer_id, amount, t.event_timestamp, credit_score, overall_risk_score, fraud_risk_score,
    credit_score_tier, risk_segment, underwriting_tier
FROM {{stream_transaction_ingest}} AS t
LEFT JOIN {{tiered_credit}} USING (customer_id)
LEFT JOIN {{tiered_risk}} USING (customer_id)
