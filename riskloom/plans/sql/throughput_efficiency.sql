WITH means AS (
    SELECT feature_service, batch_size, feature_count, avg(ms) AS mean_ms
    FROM {{logged_requests}} JOIN feature_services USING (feature_service)
    WHERE ms IS NOT NULL AND batch_size > 0
    GROUP BY ALL
)
SELECT feature_service, batch_size, mean_ms, mean_ms / batch_size AS ms_per_entity,
    CASE WHEN mean_ms > 0 THEN 1000 / mean_ms ELSE 0 END AS requests_per_second,
    CASE WHEN mean_ms > 0 THEN 1000 * batch_size::DOUBLE / mean_ms ELSE 0 END AS entities_per_second,
    CASE WHEN mean_ms > 0 THEN feature_count / mean_ms ELSE 0 END AS features_per_ms,
    single / nullif(ms_per_entity, 0) AS batch_gain
FROM means LEFT JOIN (SELECT feature_service, mean_ms AS single FROM means WHERE batch_size = 1) USING (feature_service)
