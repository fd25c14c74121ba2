SELECT DISTINCT ON (source_table, entity_key)
    source_table, entity_key, row_id, event_timestamp, event_timestamp + ttl AS expires_at
FROM {{history_rows}}
WHERE event_timestamp BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-07-01'
ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
