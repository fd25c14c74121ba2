SELECT DISTINCT ON (customer_id) *
FROM lab_results
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
