SELECT DISTINCT ON (customer_id) *
FROM customer_credit_data
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
