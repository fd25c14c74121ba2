SELECT *,
    CASE WHEN credit_score >= 800 THEN 'A' WHEN credit_score >= 740 THEN 'B' WHEN credit_score >= 670 THEN 'C'
        WHEN credit_score >= 580 THEN 'D' WHEN credit_score < 580 THEN 'F' END AS credit_score_tier
FROM {{current_credit}}
