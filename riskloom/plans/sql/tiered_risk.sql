SELECT *,
    CASE WHEN overall_risk_score < 40 THEN 'low' WHEN overall_risk_score < 70 THEN 'medium'
        WHEN overall_risk_score >= 70 THEN 'high' END AS risk_segment,
    CASE WHEN overall_risk_score < 30 THEN 'preferred' WHEN overall_risk_score < 50 THEN 'standard'
        WHEN overall_risk_score < 70 THEN 'substandard' WHEN overall_risk_score >= 70 THEN 'decline' END AS underwriting_tier
FROM {{current_risk}}
