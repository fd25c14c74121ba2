SELECT DISTINCT *, CASE WHEN success AND isfinite(latency_ms) THEN latency_ms END AS ms FROM request_logs
