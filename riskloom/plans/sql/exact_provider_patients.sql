WITH claims AS {{current_claims}}
SELECT provider_id, month_start, claims_volume_monthly, unique_patients_monthly,
    (SELECT count(DISTINCT customer_id) FROM claims
        WHERE provider_id = a.provider_id AND date_diff('month', event_timestamp::DATE, a.month_start) BETWEEN 0 AND 11
    ) AS unique_patients_12m
FROM {{provider_activity}} AS a
