SELECT feature_service, request_timestamp::DATE AS request_date, list(ms ORDER BY ms) AS sorted
FROM {{logged_requests}}
WHERE ms IS NOT NULL
GROUP BY ALL
