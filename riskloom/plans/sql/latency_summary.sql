SELECT feature_service, count(*) AS samples, avg(ms) AS mean_ms, median(ms) AS median_ms, min(ms) AS min_ms,
    max(ms) AS max_ms, coalesce(stddev_samp(ms), 0) AS stdev_ms
FROM {{logged_requests}}
WHERE ms IS NOT NULL
GROUP BY feature_service
