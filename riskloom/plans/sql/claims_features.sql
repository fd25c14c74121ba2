WITH to_round AS (
    SELECT customer_id, count(claim_id) AS n, sum(claim_amount_requested) AS total, max(claim_amount_requested) AS largest,
        count(*) FILTER (siu_referral) AS referrals,
        [[total, count(claim_amount_requested)], [least(n, 3), 3],
            [sum(days_to_settlement)::BIGINT, count(days_to_settlement)],
            [count(*) FILTER (litigation_flag), count(litigation_flag)]] AS quotients
    FROM {{customer_claims}}
    GROUP BY customer_id
)
SELECT customer_id, n::INTEGER AS total_claims_lifetime, coalesce(total, 0)::DECIMAL(15, 2) AS total_claims_amount_lifetime,
    coalesce(rounded[1], 0)::DECIMAL(15, 2) AS avg_claim_amount, coalesce(largest, 0)::DECIMAL(15, 2) AS max_claim_amount,
    rounded[2]::DECIMAL(5, 2) AS claim_frequency_score, referrals::INTEGER AS siu_referral_count,
    coalesce(rounded[3], CASE WHEN n > 0 THEN 30 ELSE 0 END)::DECIMAL(10, 2) AS avg_settlement_days,
    coalesce(rounded[4], 0)::DECIMAL(5, 2) AS litigation_rate
FROM {{rounded_quotients}}
