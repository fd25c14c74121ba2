WITH services AS {{measured_services}}
SELECT s.feature_service, s.mean_ms, b.feature_service AS baseline_service, s.mean_ms - b.mean_ms AS overhead_ms,
    100 * overhead_ms / nullif(b.mean_ms, 0) AS overhead_pct,
    CASE WHEN s.transform_count > 0 THEN overhead_ms / s.transform_count END AS overhead_per_transform_ms
FROM services AS s
LEFT JOIN (FROM services WHERE transform_count = 0 ORDER BY mean_ms, feature_service LIMIT 1) AS b ON true
