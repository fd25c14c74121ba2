WITH hours AS (
    SELECT feature_service, date_trunc('hour', request_timestamp) AS window_start, count(*) AS requests,
        count(*) FILTER (success IS NOT TRUE) AS failures, max(concurrency) AS peak,
        count(ms) AS n, list(ms ORDER BY ms NULLS LAST) AS sorted
    FROM {{logged_requests}}
    WHERE feature_service IS NOT NULL AND request_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT feature_service, window_start, requests, failures, sorted[n * 99 // 100 + 1] AS p99_ms,
    coalesce(p99_ms > coalesce(target_p99_ms, 300), false) AS latency_alert, coalesce(peak > 15, false) AS concurrency_alert
FROM hours LEFT JOIN feature_services USING (feature_service)
