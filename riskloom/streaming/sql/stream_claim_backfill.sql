WITH both_sides AS (
    SELECT claim_id, event_timestamp, customer_id, claim_amount_requested::DOUBLE AS claim_amount_requested, claim_type,
        claim_status, provider_id, 'history' AS origin, created_at, row_id
    FROM claims_history
    UNION ALL
    SELECT id, event_timestamp, customer_id, amount, kind, detail, NULL, 'stream', received_at, message_id
    FROM {{parsed_messages}}
    WHERE topic = 'claims' AND reason IS NULL
)
SELECT DISTINCT ON (claim_id, event_timestamp) * EXCLUDE (created_at, row_id)
FROM both_sides
ORDER BY origin, created_at DESC NULLS LAST, row_id DESC
