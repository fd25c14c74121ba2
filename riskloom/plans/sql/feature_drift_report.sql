WITH profiles AS (FROM customer_profiles), credit AS (FROM customer_credit_data), risk AS (FROM customer_risk_metrics),
baseline AS (
    WITH customer_profiles AS (FROM profiles WHERE event_timestamp <= TIMESTAMP '2024-07-01'),
        customer_credit_data AS (FROM credit WHERE event_timestamp <= TIMESTAMP '2024-07-01'),
        customer_risk_metrics AS (FROM risk WHERE event_timestamp <= TIMESTAMP '2024-07-01')
    SELECT *, true AS is_baseline FROM {{customer_feature_values}}
),
latest AS (
    WITH customer_profiles AS (FROM profiles WHERE event_timestamp <= TIMESTAMP '2025-07-01'),
        customer_credit_data AS (FROM credit WHERE event_timestamp <= TIMESTAMP '2025-07-01'),
        customer_risk_metrics AS (FROM risk WHERE event_timestamp <= TIMESTAMP '2025-07-01')
    SELECT *, false AS is_baseline FROM {{customer_feature_values}}
),
tallies AS (
    SELECT feature_name, is_number, value, count(*) FILTER (is_baseline) AS b, count(*) FILTER (NOT is_baseline) AS c
    FROM (FROM baseline UNION ALL FROM latest)
    GROUP BY ALL
),
gaps AS (
    SELECT feature_name, is_number, abs(
        if(is_number, sum(b) OVER so_far, b) / nullif(sum(b) OVER feature, 0)
        - if(is_number, sum(c) OVER so_far, c) / nullif(sum(c) OVER feature, 0)
    ) AS gap
    FROM tallies
    WHERE value IS NOT NULL
    WINDOW feature AS (PARTITION BY feature_name),
        so_far AS (PARTITION BY feature_name ORDER BY try_cast(value AS DOUBLE))
)
FROM (
    SELECT feature_name,
        sum(if(value IS NULL, 0, b))::BIGINT AS baseline_values, sum(if(value IS NULL, b, 0))::BIGINT AS baseline_nulls,
        sum(if(value IS NULL, 0, c))::BIGINT AS current_values, sum(if(value IS NULL, c, 0))::BIGINT AS current_nulls
    FROM tallies
    GROUP BY ALL
)
LEFT JOIN (
    SELECT feature_name, if(is_number, max(gap), sum(gap) / 2) AS distance FROM gaps GROUP BY feature_name, is_number
) USING (feature_name)
