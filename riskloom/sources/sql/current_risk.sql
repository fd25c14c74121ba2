SELECT DISTINCT ON (customer_id) *
FROM customer_risk_metrics
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
