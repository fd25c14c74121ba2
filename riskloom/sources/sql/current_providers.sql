SELECT DISTINCT ON (provider_id) *
FROM provider_network
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
