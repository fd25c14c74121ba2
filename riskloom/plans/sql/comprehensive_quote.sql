SELECT request_id, customer_id, c.* EXCLUDE (customer_id, event_timestamp, created_timestamp), p.* EXCLUDE (request_id)
FROM quote_requests
LEFT JOIN {{served_customers}} AS c USING (customer_id)
JOIN {{premium_quote}} AS p USING (request_id)
