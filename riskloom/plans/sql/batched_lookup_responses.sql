WITH answers AS (
    SELECT log_id, list(c ORDER BY key_position) AS found, count(event_timestamp) AS keys_found
    FROM {{logged_keys}} LEFT JOIN {{served_customers}} AS c USING (customer_id)
    GROUP BY log_id
),
calls AS (
    SELECT log_id, CASE WHEN len(entity_keys) = 0 THEN [] ELSE found END AS customers, keys_found
    FROM (SELECT DISTINCT * FROM request_logs) LEFT JOIN answers USING (log_id)
)
SELECT log_id, [c.age FOR c IN customers] AS age, [c.gender FOR c IN customers] AS gender,
    [c.state FOR c IN customers] AS state, [c.credit_score FOR c IN customers] AS credit_score,
    [c.overall_risk_score FOR c IN customers] AS overall_risk_score, coalesce(keys_found, 0)::INTEGER AS keys_found
FROM calls
