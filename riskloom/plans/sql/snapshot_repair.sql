WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_table, entity_key ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
    ) AS place
    FROM {{history_rows}}
    WHERE event_timestamp <= TIMESTAMP '2025-06-16'
),
versions AS (
    SELECT source_table, entity_key, arg_min(row_id, place) AS expected_row_id,
        arg_min(row_id, place) FILTER (created_at <= TIMESTAMP '2025-06-16') AS row_id_before,
        arg_min(row_id, place) FILTER (
            created_at <= TIMESTAMP '2025-06-16' OR event_timestamp >= TIMESTAMP '2025-06-09'
        ) AS row_id_after
    FROM ranked
    GROUP BY ALL
)
SELECT source_table, entity_key, if(row_id_before IS NULL, 'missing', 'stale') AS finding, expected_row_id,
    row_id_before, row_id_after, row_id_after IS NOT DISTINCT FROM expected_row_id AS repaired
FROM versions
WHERE row_id_before IS DISTINCT FROM expected_row_id
