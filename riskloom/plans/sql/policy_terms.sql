WITH to_round AS (
    SELECT *, coverage_amount::DECIMAL(30, 2) * premium_rate AS yearly, [[yearly, 12], [yearly, 1]] AS quotients
    FROM {{current_policies}}
)
SELECT policy_id, rounded[1]::DECIMAL(18, 2) AS premium_monthly, rounded[2]::DECIMAL(18, 2) AS premium_annual,
    upper(replace(left(policy_type, 3), 'ß', 'ss')) || product_number AS product_code,
    CASE WHEN regexp_full_match(policy_start_date, '\d{4}-\d\d-\d\d') AND policy_start_date >= '0001'
        THEN TRY_CAST(policy_start_date AS DATE) END AS start_date
FROM {{rounded_quotients}}
