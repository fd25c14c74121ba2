-- The claims aggregate table without its time of writing.
SELECT *, TIMESTAMP '2025-07-01' AS event_timestamp
FROM {{claims_features}}
JOIN {{claims_trailing}} USING (customer_id)
JOIN {{claims_mix}} USING (customer_id)
JOIN {{claim_intervals}} USING (customer_id)
