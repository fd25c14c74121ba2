WITH grouped AS (
    SELECT feature_service, batch_size, count(*) AS total, count(*) FILTER (success) AS good, avg(ms) AS mean,
        count(ms) AS n, list(ms ORDER BY ms NULLS LAST) AS sorted
    FROM {{logged_requests}}
    GROUP BY ALL
)
SELECT feature_service, batch_size, total AS total_requests, good AS successful_requests, total - good AS failed_requests,
    100 * good / total AS success_rate, coalesce(mean, 0) AS mean_latency_ms,
    coalesce(sorted[n * 50 // 100 + 1], 0) AS p50_latency_ms, coalesce(sorted[n * 95 // 100 + 1], 0) AS p95_latency_ms,
    coalesce(sorted[n * 99 // 100 + 1], 0) AS p99_latency_ms, CASE WHEN mean > 0 THEN 1000 / mean ELSE 0 END AS throughput_rps
FROM grouped
