WITH grouped AS (
    SELECT feature_service, batch_size, concurrency, count(*) AS requests, count(*) FILTER (success) AS good,
        count(ms) AS n, list(ms ORDER BY ms NULLS LAST) AS sorted
    FROM {{logged_requests}}
    GROUP BY ALL
)
SELECT feature_service, batch_size, concurrency, requests, 100 * good / requests AS success_rate,
    100 * good > 95 * requests AS is_valid,
    coalesce(sorted[n * 50 // 100 + 1], 0) AS p50_ms, coalesce(sorted[n * 90 // 100 + 1], 0) AS p90_ms,
    coalesce(sorted[n * 95 // 100 + 1], 0) AS p95_ms, coalesce(sorted[n * 99 // 100 + 1], 0) AS p99_ms
FROM grouped
