SELECT feature_count, transform_count, batch_size, concurrency, ms
FROM {{logged_requests}} JOIN feature_services USING (feature_service)
WHERE ms IS NOT NULL AND batch_size IS NOT NULL AND concurrency IS NOT NULL
