SELECT customer_id, row_id, overall_risk_score, claims_risk_score, fraud_risk_score, event_timestamp, history_rows
FROM {{current_risk}}
JOIN (SELECT customer_id, count(DISTINCT row_id) AS history_rows FROM customer_risk_metrics GROUP BY ALL) USING (customer_id)
