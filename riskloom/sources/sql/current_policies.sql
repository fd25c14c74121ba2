SELECT DISTINCT ON (policy_id) *
FROM policy_details
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
