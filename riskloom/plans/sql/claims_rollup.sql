SELECT customer_id, count(*) AS total_claims, coalesce(sum(claim_amount_requested), 0)::DECIMAL(25, 2) AS total_amount,
    avg(claim_amount_requested) AS avg_amount, max(claim_amount_requested) AS max_amount,
    coalesce(sum(claim_amount_approved), 0)::DECIMAL(25, 2) AS approved_amount, count(*) FILTER (siu_referral) AS siu_count,
    avg(fraud_score) AS avg_fraud_score, avg(days_to_settlement) AS avg_settlement,
    avg(litigation_flag::INTEGER) AS litigation_rate
FROM {{current_claims}}
GROUP BY customer_id
