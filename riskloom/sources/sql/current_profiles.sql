SELECT DISTINCT ON (customer_id) *
FROM customer_profiles
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
