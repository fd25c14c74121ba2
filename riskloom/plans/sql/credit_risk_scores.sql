WITH scores AS (
    SELECT customer_id, coalesce(credit_score, 700) AS score, credit_score IS NULL AS defaulted
    FROM (SELECT DISTINCT customer_id FROM customer_profiles) LEFT JOIN {{current_credit}} USING (customer_id)
)
SELECT customer_id, score AS credit_score, defaulted,
    CASE WHEN score >= 800 THEN 'A' WHEN score >= 740 THEN 'B' WHEN score >= 670 THEN 'C' WHEN score >= 580 THEN 'D'
        ELSE 'F' END AS credit_score_tier,
    round(least(greatest(100 - (score::DOUBLE - 300) / 5.5, 0), 100), 1)::DECIMAL(5, 1) AS risk_score,
    CASE WHEN risk_score < 40 THEN 'low' WHEN risk_score < 70 THEN 'medium' ELSE 'high' END AS risk_segment,
    CASE WHEN risk_score < 30 THEN 'preferred' WHEN risk_score < 50 THEN 'standard' WHEN risk_score < 70 THEN 'substandard'
        ELSE 'decline' END AS underwriting_tier
FROM scores
