SELECT customer_id, p.event_timestamp, p.created_at AS created_timestamp,
    p.* EXCLUDE (row_id, customer_id, event_timestamp, created_at),
    credit_score, credit_score_tier,
    c.* EXCLUDE (row_id, customer_id, event_timestamp, created_at, credit_score, credit_score_tier),
    r.* EXCLUDE (row_id, customer_id, event_timestamp, created_at)
FROM {{current_profiles}} AS p
JOIN {{tiered_credit}} AS c USING (customer_id)
JOIN {{tiered_risk}} AS r USING (customer_id)
