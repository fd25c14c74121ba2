-- One row per customer and feature, with the value as text and whether it is a number.
SELECT feature_name, entry.value, entry.is_number
FROM (
    UNPIVOT (
        SELECT {
            'value': COLUMNS(* EXCLUDE (customer_id, event_timestamp, created_timestamp))::VARCHAR,
            'is_number': typeof(COLUMNS(* EXCLUDE (customer_id, event_timestamp, created_timestamp)))
                NOT IN ('VARCHAR', 'BOOLEAN')
        } AS '\0'
        FROM {{customer_consolidated}}
    ) ON COLUMNS(*) INTO NAME feature_name VALUE entry
)
