-- One row per call with a transform and declared input; a list stands for its first element.
WITH calls AS (
    SELECT log_id, feature_service, request_context,
        CASE WHEN json_type(TRY_CAST(request_context AS JSON)) = 'OBJECT' THEN request_context::JSON END AS context,
        unnest(['requested_coverage', 'requested_deductible', 'policy_type', 'term_months', 'additional_drivers',
            'vehicle_age']) AS field
    FROM (SELECT DISTINCT * FROM request_logs) JOIN feature_services USING (feature_service)
    WHERE transform_count > 0
)
SELECT *, json_exists(context, field) AS present,
    json_extract(context, '$.' || field || CASE WHEN json_type(context, field) = 'ARRAY' THEN '[0]' ELSE '' END) AS value
FROM calls
