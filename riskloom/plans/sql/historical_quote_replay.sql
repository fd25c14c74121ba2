WITH to_price AS (
    SELECT q.*, age, region_risk_zone, credit_score
    FROM quote_requests AS q
    LEFT JOIN LATERAL (
        FROM customer_profiles WHERE customer_id = q.customer_id AND event_timestamp <= q.request_timestamp
        ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
    ) ON true
    LEFT JOIN LATERAL (
        FROM customer_credit_data WHERE customer_id = q.customer_id AND event_timestamp <= q.request_timestamp
        ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC LIMIT 1
    ) ON true
)
SELECT request_id, past.request_timestamp, past.annual::DECIMAL(10, 2) AS annual_premium_then,
    today.annual::DECIMAL(10, 2) AS annual_premium_now,
    (annual_premium_now - annual_premium_then)::DECIMAL(10, 2) AS premium_change
FROM {{premiums}} AS past JOIN {{priced_requests}} AS today USING (request_id)
