SELECT DISTINCT ON (claim_id) *
FROM claims_history
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
