WITH claims_history AS (FROM main.claims_history WHERE event_timestamp <= TIMESTAMP '2025-07-01'),
policy_details AS (FROM main.policy_details WHERE event_timestamp <= TIMESTAMP '2025-07-01'),
customer_credit_data AS (FROM main.customer_credit_data WHERE event_timestamp <= TIMESTAMP '2025-07-01'),
counted AS (
    FROM {{current_claims}}
    WHERE lower(trim(claim_status)) IS DISTINCT FROM 'denied'
        AND event_timestamp > TIMESTAMP '2025-07-01' - INTERVAL 1095 DAY
),
factors AS (
    SELECT policy_id, customer_id, premium_annual,
        (1 - least(greatest(total_discount_pct, 0), 100) * 0.01)::DECIMAL(5, 4) AS discount_factor,
        CASE WHEN credit_score BETWEEN 800 AND 850 THEN 0.85 WHEN credit_score BETWEEN 300 AND 599 THEN 1.35
            WHEN credit_score BETWEEN 600 AND 699 THEN 1.15 ELSE 1 END::DECIMAL(5, 4) AS credit_factor,
        CASE (SELECT count(*) FROM counted WHERE policy_id = p.policy_id)
            WHEN 0 THEN 0.95 WHEN 1 THEN 1.05 WHEN 2 THEN 1.2 ELSE 1.4 END::DECIMAL(5, 4) AS claims_factor
    FROM {{current_policies}} AS p
    JOIN {{policy_terms}} USING (policy_id)
    LEFT JOIN {{current_credit}} USING (customer_id)
),
to_round AS (
    SELECT *,
        [[premium_annual::DECIMAL(20, 2) * discount_factor * credit_factor * claims_factor * 100, 100]] AS quotients
    FROM factors
)
SELECT policy_id, customer_id, premium_annual, discount_factor, credit_factor, claims_factor,
    rounded[1]::DECIMAL(18, 2) AS renewal_premium
FROM {{rounded_quotients}}
