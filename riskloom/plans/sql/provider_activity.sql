SELECT provider_id, date_trunc('month', event_timestamp)::DATE AS month_start, count(*) AS claims_volume_monthly,
    count(DISTINCT customer_id) AS unique_patients_monthly, avg(claim_amount_requested) AS avg_claim_amount
FROM {{current_claims}}
WHERE provider_id IS NOT NULL
GROUP BY ALL
