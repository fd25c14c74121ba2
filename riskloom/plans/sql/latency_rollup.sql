WITH grouped AS (
    SELECT CASE grouping(feature_service) WHEN 0 THEN 'service' ELSE 'total' END AS scope, feature_service,
        count(*) AS n, avg(ms) AS mean_ms, list(ms ORDER BY ms) AS sorted
    FROM {{logged_requests}}
    WHERE ms IS NOT NULL
    GROUP BY ROLLUP (feature_service)
)
SELECT scope, feature_service, n AS samples, mean_ms, sorted[n * 95 // 100 + 1] AS p95_ms, sorted[n * 99 // 100 + 1] AS p99_ms,
    CASE WHEN p95_ms < 100 THEN 'excellent' WHEN p95_ms < 200 THEN 'good' ELSE 'slow' END AS grade
FROM grouped
WHERE n > 0
