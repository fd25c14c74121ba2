WITH at_start AS (
    WITH customer_risk_metrics AS (
        FROM main.customer_risk_metrics WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-06-01'
    )
    SELECT customer_id, overall_risk_score AS risk_score_before FROM {{served_customers}}
)
SELECT request_id, risk_score_before, overall_risk_score, underwriting_tier, estimated_annual_premium, (
    SELECT r.overall_risk_score::FLOAT FROM customer_risk_metrics AS r
    WHERE r.customer_id = q.customer_id AND r.event_timestamp <= q.request_timestamp
    ORDER BY r.event_timestamp DESC, r.created_at DESC NULLS LAST, r.row_id DESC LIMIT 1
) AS risk_score_at_request
FROM quote_requests AS q
LEFT JOIN at_start USING (customer_id)
JOIN {{comprehensive_quote}} USING (request_id)
