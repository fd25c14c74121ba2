WITH to_round AS (
    SELECT claim_id,
        CASE WHEN claim_amount_requested IS NOT NULL
            THEN least(greatest(claim_amount_requested, 100), 500000) END::DECIMAL(20, 2) AS requested,
        requested * least(greatest(approval_ratio, 0), 1)::DECIMAL(4, 3) AS approved,
        [[approved, 1], [approved * paid_ratio, 1]] AS quotients
    FROM {{current_claims}}
    WHERE approval_ratio IS NOT NULL
)
SELECT claim_id, requested::DECIMAL(15, 2) AS settlement_requested, rounded[1]::DECIMAL(15, 2) AS settlement_approved,
    rounded[2]::DECIMAL(15, 2) AS settlement_paid
FROM {{rounded_quotients}}
