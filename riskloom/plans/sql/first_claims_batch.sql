SELECT * FROM {{claims_batch_assessment}} ORDER BY claim_id LIMIT 5
