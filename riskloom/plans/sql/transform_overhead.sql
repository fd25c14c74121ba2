WITH services AS {{measured_services}}
SELECT s.feature_service, t.feature_service AS twin_service, s.mean_ms,
    CASE WHEN s.feature_service = 'premium_only' AND twin_service = 'customer_baseline'
        THEN t.mean_ms / 40 * 3 ELSE t.mean_ms END AS retrieval_ms,
    s.mean_ms - retrieval_ms AS overhead_ms,
    CASE WHEN overhead_ms < 10 THEN 'excellent' WHEN overhead_ms < 20 THEN 'good' ELSE 'slow' END AS grade
FROM services AS s JOIN services AS t
    ON s.feature_service = 'premium_only' AND t.feature_service = 'customer_baseline'
    OR s.use_case = 'latency_testing' AND t.use_case = 'latency_testing'
        AND s.transform_count > 0 AND t.transform_count = 0 AND s.feature_count = t.feature_count
