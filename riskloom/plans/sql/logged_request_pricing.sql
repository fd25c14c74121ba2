WITH contexts AS (
    SELECT log_id,
        coalesce(max(TRY_CAST(value AS DOUBLE)) FILTER (field = 'requested_coverage'), 100000) AS requested_coverage,
        coalesce(max(TRY_CAST(value AS DOUBLE)) FILTER (field = 'requested_deductible'), 500) AS requested_deductible,
        coalesce(max(TRY_CAST(value AS DOUBLE)) FILTER (field = 'vehicle_age'), 3) AS vehicle_age
    FROM {{context_fields}} JOIN {{request_context_validation}} USING (log_id)
    WHERE status = 'ok'
    GROUP BY log_id
),
to_price AS (FROM contexts JOIN {{logged_keys}} USING (log_id) LEFT JOIN {{customer_consolidated}} USING (customer_id))
SELECT log_id, key_position, customer_id, requested_coverage, requested_deductible, vehicle_age,
    quote.estimated_annual_premium, quote.estimated_monthly_premium
FROM {{premiums}}
