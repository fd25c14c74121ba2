-- The feature log without its log_id, whose form is free.
SELECT request_id, feature_service, customer_id AS entity_key, request_timestamp,
    to_json(features)::VARCHAR AS features_requested, NULL::INTEGER AS response_time_ms
FROM quote_requests JOIN feature_services USING (feature_service)
