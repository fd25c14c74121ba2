WITH customer_profiles AS (FROM customer_profiles WHERE event_timestamp <= TIMESTAMP '2025-07-01'),
customer_credit_data AS (FROM customer_credit_data WHERE event_timestamp <= TIMESTAMP '2025-07-01'),
customer_risk_metrics AS (FROM customer_risk_metrics WHERE event_timestamp <= TIMESTAMP '2025-07-01')
SELECT * FROM {{served_customers}} WHERE event_timestamp >= TIMESTAMP '2025-06-01'
