SELECT table_name, 'ok' AS status, sum(versions)::BIGINT AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (versions > 1) AS repeated_keys, NULL::VARCHAR AS error_message
FROM (SELECT table_name, entity, count(*) AS versions FROM {{event_rows}} GROUP BY ALL)
GROUP BY table_name
