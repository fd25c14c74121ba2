SELECT * FROM feature_services
JOIN (SELECT feature_service, avg(ms) AS mean_ms FROM {{logged_requests}} WHERE ms IS NOT NULL GROUP BY ALL)
    USING (feature_service)
