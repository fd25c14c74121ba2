-- The provider feature table without its centrality, which is iterative.
WITH claims_history AS (FROM {{current_claims}} WHERE event_timestamp <= TIMESTAMP '2025-07-01'),
provider_network AS (FROM main.provider_network WHERE event_timestamp <= TIMESTAMP '2025-07-01')
SELECT p.* EXCLUDE (row_id) REPLACE (TIMESTAMP '2025-07-01' AS event_timestamp, TIMESTAMP '2025-07-01' AS created_at),
    coalesce(claims_volume_monthly, 0) AS claims_volume_monthly,
    coalesce(unique_patients_monthly, 0) AS unique_patients_monthly, avg_claim_amount, billing_anomaly_score,
    referral_count_to, referral_count_from, referral_partners
FROM {{current_providers}} AS p
LEFT JOIN (FROM {{provider_activity}} WHERE month_start = DATE '2025-06-01') USING (provider_id)
LEFT JOIN {{provider_billing_anomaly}} USING (provider_id)
JOIN {{provider_referrals}} USING (provider_id)
