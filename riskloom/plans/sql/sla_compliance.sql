WITH baselines AS (
    SELECT batch_size, concurrency, avg(ms) AS baseline
    FROM {{logged_requests}} WHERE feature_service = 'customer_baseline' AND batch_size > 0
    GROUP BY ALL
),
timed AS (
    SELECT *, CASE WHEN transform_count > 0 THEN (ms - baseline / 40 * feature_count) / batch_size END AS own
    FROM feature_services
    LEFT JOIN {{logged_requests}} USING (feature_service)
    LEFT JOIN baselines USING (batch_size, concurrency)
),
grouped AS (
    SELECT feature_service, target_p99_ms, expected_mean_ms, count(ms) AS samples, avg(ms) AS mean_ms,
        list(ms ORDER BY ms NULLS LAST)[count(ms) * 99 // 100 + 1] AS p99_ms, avg(own) AS transform_mean_ms,
        list(own ORDER BY own NULLS LAST)[count(own) * 95 // 100 + 1] AS transform_p95_ms,
        CASE WHEN count(own) = 1 THEN 0 ELSE stddev_samp(own) END AS transform_stdev_ms
    FROM timed
    GROUP BY ALL
)
SELECT feature_service, samples, mean_ms, p99_ms, p99_ms <= target_p99_ms AS p99_ok,
    mean_ms <= 1.2 * expected_mean_ms AS mean_ok, transform_p95_ms < 15 AS transform_fast,
    transform_stdev_ms < 2 AS transform_steady,
    CASE WHEN transform_mean_ms < 10 THEN 'excellent' WHEN transform_mean_ms < 20 THEN 'good'
        WHEN transform_mean_ms >= 20 THEN 'slow' END AS transform_grade,
    transform_mean_ms, transform_p95_ms, transform_stdev_ms
FROM grouped
