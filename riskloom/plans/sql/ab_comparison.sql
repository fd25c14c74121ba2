WITH sides AS (
    SELECT feature_service AS name, avg(ms) AS mean FROM {{logged_requests}}
    GROUP BY name
    HAVING count(ms) > 0 AND 100 * count(*) FILTER (success) > 80 * count(*)
),
pairs AS (
    SELECT feature_service, replaces_service, older.mean - newer.mean IS NOT NULL AS is_valid,
        printf('%.2f', older.mean - newer.mean)::DOUBLE AS improvement_ms,
        printf('%.1f', 100 * (older.mean - newer.mean) / nullif(older.mean, 0))::DOUBLE AS improvement_pct,
        printf('%.2f', older.mean - newer.mean - expected_gain_ms)::DOUBLE AS vs_expected_ms,
        older.mean - newer.mean >= 0.7 * expected_gain_ms AS meets_expectation
    FROM feature_services
    LEFT JOIN sides AS newer ON newer.name = feature_service
    LEFT JOIN sides AS older ON older.name = replaces_service
    WHERE replaces_service IS NOT NULL
)
SELECT *, sum(improvement_ms) OVER () AS total_improvement_ms, avg(improvement_pct) OVER () AS avg_improvement_pct
FROM pairs
