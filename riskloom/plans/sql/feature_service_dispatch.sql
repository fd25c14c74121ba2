WITH served AS (FROM quote_requests JOIN feature_services USING (feature_service)),
customers AS (SELECT customer_id, to_json(c) AS document FROM {{customer_consolidated}} AS c),
stored AS (
    SELECT request_id, feature_service, feature_name, json_extract(document, feature_name) AS value
    FROM (SELECT *, unnest(list_distinct(features)) AS feature_name FROM served)
    LEFT JOIN customers USING (customer_id)
    WHERE feature_name IN (SELECT column_name FROM (DESCRIBE FROM {{customer_consolidated}}))
        AND feature_name NOT IN ('customer_id', 'event_timestamp', 'created_timestamp')
),
computed AS (UNPIVOT {{premium_quote}} ON COLUMNS(* EXCLUDE (request_id)) INTO NAME feature_name VALUE value)
SELECT request_id, feature_service, feature_name,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS number_value,
    CASE WHEN json_type(value) IN ('VARCHAR', 'BOOLEAN') THEN value ->> '$' END AS text_value
FROM stored
UNION ALL
SELECT request_id, feature_service, feature_name, value, NULL
FROM served JOIN computed USING (request_id)
WHERE transform_count > 0
