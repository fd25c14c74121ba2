WITH versions AS (FROM {{history_rows}} WHERE source_table LIKE 'customer%' OR source_table = 'lab_results'),
wanted AS (
    SELECT entity_key,
        unnest(['customer_profiles', 'customer_credit_data', 'customer_risk_metrics', 'lab_results']) AS source_table
    FROM (SELECT DISTINCT entity_key FROM versions)
),
newest AS (
    SELECT DISTINCT ON (source_table, entity_key) *, event_timestamp + ttl >= TIMESTAMP '2025-07-01' AS fresh
    FROM versions
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
)
SELECT entity_key AS customer_id, source_table,
    CASE WHEN fresh IS NULL THEN 'missing' WHEN fresh THEN 'fresh' ELSE 'expired' END AS status,
    event_timestamp, CASE WHEN fresh THEN watched END AS feature_value
FROM wanted LEFT JOIN newest USING (entity_key, source_table)
