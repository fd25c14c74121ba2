-- Every customer with their claims up to the business date; one without any has a row of nulls.
SELECT *
FROM (SELECT DISTINCT customer_id FROM customer_profiles)
LEFT JOIN (FROM {{current_claims}} WHERE event_timestamp <= TIMESTAMP '2025-07-01') USING (customer_id)
