SELECT log_id, feature_service,
    CASE
        WHEN request_context IS NULL THEN 'absent'
        WHEN context IS NULL THEN 'malformed'
        WHEN NOT bool_and(present) THEN 'missing_fields'
        WHEN bool_or(CASE field WHEN 'policy_type' THEN json_type(value) NOT IN ('NULL', 'VARCHAR')
            ELSE json_type(value) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') END) THEN 'wrong_type'
        ELSE 'ok'
    END AS status,
    CASE WHEN context IS NOT NULL THEN count(*) FILTER (NOT present) END::INTEGER AS missing_count
FROM {{context_fields}}
GROUP BY log_id, feature_service, request_context, context
