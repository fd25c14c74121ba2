WITH used AS (
    SELECT *, avg(claim_amount_requested) OVER (PARTITION BY claim_type) AS norm
    FROM {{current_claims}}
    WHERE provider_id IS NOT NULL AND claim_amount_requested > 0
)
SELECT provider_id, count(*) AS claims, sum(claim_amount_requested)::DECIMAL(25, 2) AS billed_amount,
    sum(norm) AS expected_amount, billed_amount / expected_amount AS billing_anomaly_score, network_status, suspended_flag
FROM used LEFT JOIN {{current_providers}} USING (provider_id)
GROUP BY provider_id, network_status, suspended_flag
