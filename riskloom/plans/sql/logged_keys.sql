SELECT log_id, (generate_subscripts(entity_keys, 1) - 1)::INTEGER AS key_position, unnest(entity_keys) AS customer_id
FROM (SELECT DISTINCT * FROM request_logs)
