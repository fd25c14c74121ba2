WITH RECURSIVE suspicious AS (
    FROM {{current_claims}} WHERE provider_id IS NOT NULL AND (fraud_score >= 40 OR siu_referral)
),
neighbours AS (
    SELECT DISTINCT a.provider_id AS here, b.provider_id AS there FROM suspicious AS a JOIN suspicious AS b USING (customer_id)
),
reachable (provider_id, reached) AS (
    FROM neighbours UNION SELECT provider_id, there FROM reachable JOIN neighbours ON reached = here
),
placed AS (
    FROM suspicious JOIN (SELECT provider_id, min(reached) AS ring FROM reachable GROUP BY provider_id) USING (provider_id)
)
SELECT unnest(list(DISTINCT customer_id)) AS customer_id, min(placed.customer_id) AS ring_id,
    count(DISTINCT placed.customer_id) AS ring_customers, count(DISTINCT provider_id) AS ring_providers,
    count(*) AS ring_claims, coalesce(sum(claim_amount_requested), 0)::DECIMAL(25, 2) AS ring_amount
FROM placed
GROUP BY ring
