SELECT
    CASE table_name WHEN 'customer_credit_data' THEN 'customer_credit' WHEN 'customer_risk_metrics' THEN 'customer_risk'
        WHEN 'customer_transactions' THEN 'transactions' ELSE table_name END AS dataset,
    count(*) AS row_count, column_count, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
    count(*) - count(created_at) AS missing_created
FROM {{event_rows}}
GROUP BY ALL
