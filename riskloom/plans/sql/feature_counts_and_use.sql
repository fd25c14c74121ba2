-- The catalog's counted columns.
WITH counts AS (
    SELECT feature_name, count(value) AS filled_values, count(*) - count(value) AS null_values,
        count(DISTINCT value) AS distinct_values
    FROM {{customer_feature_values}}
    GROUP BY ALL
),
used AS (
    SELECT *, coalesce((
        SELECT list(feature_service ORDER BY feature_service) FROM feature_services
        WHERE list_contains(features, feature_name)
    ), []) AS services
    FROM counts
)
SELECT *, (SELECT count(DISTINCT log_id) FROM request_logs WHERE list_contains(services, feature_service)) AS logged_calls
FROM used
