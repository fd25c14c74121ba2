WITH levels AS (
    SELECT feature_service, concurrency, list(ms ORDER BY ms NULLS LAST)[count(ms) * 99 // 100 + 1] AS p99,
        100 * count(*) FILTER (success) > 95 * count(*) AS reliable
    FROM {{logged_requests}}
    WHERE concurrency IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(target_p99_ms, 300) AS target,
        bool_and(reliable AND coalesce(p99 <= target, true)) OVER (PARTITION BY feature_service ORDER BY concurrency) AS safe
    FROM feature_services LEFT JOIN levels USING (feature_service)
)
SELECT feature_service, target AS target_p99_ms, min(concurrency) FILTER (NOT safe) AS breaks_at,
    max(concurrency) FILTER (safe) AS safe_concurrency, arg_max_null(p99, concurrency) FILTER (safe) AS safe_p99_ms
FROM marked
GROUP BY feature_service, target
