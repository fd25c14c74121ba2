WITH losses AS (
    SELECT policy_id, count(*) AS filed, sum(claim_amount_paid) AS paid
    FROM {{current_claims}}
    WHERE event_timestamp > TIMESTAMP '2024-07-01' AND event_timestamp <= TIMESTAMP '2025-07-01'
    GROUP BY policy_id
)
SELECT policy_type, coalesce(r.underwriting_tier, 'unscored') AS underwriting_tier, count(*) AS policies,
    coalesce(sum(premium_annual), 0)::DECIMAL(28, 2) AS annual_premium, coalesce(sum(filed), 0)::BIGINT AS claims,
    coalesce(sum(paid), 0)::DECIMAL(25, 2) AS paid_amount, paid_amount / nullif(annual_premium, 0) AS loss_ratio
FROM {{current_policies}}
JOIN {{policy_terms}} USING (policy_id)
LEFT JOIN losses USING (policy_id)
LEFT JOIN {{tiered_risk}} AS r USING (customer_id)
GROUP BY 1, 2
