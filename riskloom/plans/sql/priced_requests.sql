WITH to_price AS (FROM quote_requests LEFT JOIN {{served_customers}} USING (customer_id))
SELECT * FROM {{premiums}}
