WITH aged AS (
    SELECT *, (epoch_us(TIMESTAMP '2025-07-01') - epoch_us(event_timestamp)) // (365 * 86400000000) AS years
    FROM {{customer_claims}}
)
SELECT customer_id, (count(*) FILTER (years < 1))::INTEGER AS claims_count_1y,
    (count(*) FILTER (years < 3))::INTEGER AS claims_count_3y, (count(*) FILTER (years < 5))::INTEGER AS claims_count_5y,
    coalesce(sum(claim_amount_requested) FILTER (years < 1), 0)::DECIMAL(15, 2) AS total_claims_amount_1y,
    coalesce(sum(claim_amount_requested) FILTER (years < 3), 0)::DECIMAL(15, 2) AS total_claims_amount_3y
FROM aged
GROUP BY customer_id
