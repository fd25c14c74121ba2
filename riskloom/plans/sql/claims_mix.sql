WITH ratios AS (
    SELECT *, CASE WHEN claim_amount_requested > 0
        THEN (claim_amount_approved * 100)::HUGEINT * 1000000000000000000 // (claim_amount_requested * 100)::HUGEINT END AS ratio
    FROM {{customer_claims}}
),
to_round AS (
    SELECT customer_id, count(claim_id) AS n, count(*) FILTER (fraud_score >= 40) AS fraud,
        count(*) FILTER (claim_type = 'Property') AS property, count(*) FILTER (claim_type = 'Liability') AS liability,
        count(*) FILTER (claim_type = 'Medical') AS medical,
        [[count(*) FILTER (claim_status = 'Approved'), n], [count(*) FILTER (claim_status = 'Denied'), n],
            [(sum(ratio) // nullif(count(ratio), 0) + 5000 * sign(sum(ratio))) // 10000, 100000000000000],
            [count(*) FILTER (suspicious_indicators_count > 0), n]] AS quotients
    FROM ratios
    GROUP BY customer_id
)
SELECT customer_id, coalesce(rounded[1], 0)::DECIMAL(5, 2) AS pct_claims_approved,
    coalesce(rounded[2], 0)::DECIMAL(5, 2) AS pct_claims_denied, coalesce(rounded[3], 0)::DECIMAL(5, 2) AS avg_approval_ratio,
    fraud::INTEGER AS fraud_claims_count, coalesce(rounded[4], 0)::DECIMAL(5, 2) AS suspicious_claim_ratio,
    (n - property - liability - medical)::INTEGER AS auto_claims_count, property::INTEGER AS property_claims_count,
    liability::INTEGER AS liability_claims_count, medical::INTEGER AS medical_claims_count
FROM {{rounded_quotients}}
