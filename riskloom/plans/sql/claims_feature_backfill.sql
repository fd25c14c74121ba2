WITH visible AS (
    SELECT DISTINCT ON (as_of, claim_id) *
    FROM (
        SELECT *, unnest(generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS as_of
        FROM claims_history
    )
    WHERE event_timestamp <= as_of AND (created_at IS NULL OR created_at <= as_of)
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
)
SELECT as_of, customer_id, count(*)::INTEGER AS total_claims_lifetime,
    (count(*) FILTER (event_timestamp > as_of - INTERVAL 365 DAY))::INTEGER AS claims_count_1y,
    coalesce(sum(claim_amount_requested) FILTER (event_timestamp > as_of - INTERVAL 365 DAY), 0)::DECIMAL(25, 2)
        AS total_claims_amount_1y,
    (as_of::DATE - max(event_timestamp)::DATE)::INTEGER AS days_since_last_claim
FROM visible
GROUP BY as_of, customer_id
