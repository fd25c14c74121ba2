WITH gaps AS (
    SELECT customer_id, event_timestamp::DATE AS filed,
        filed - lag(filed) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS gap
    FROM {{customer_claims}}
),
to_round AS (SELECT customer_id, max(filed) AS latest, [[sum(gap), count(gap)]] AS quotients FROM gaps GROUP BY customer_id)
SELECT customer_id, coalesce(rounded[1], 0)::DECIMAL(10, 2) AS avg_days_between_claims,
    coalesce(DATE '2025-07-01' - latest, 9999)::INTEGER AS days_since_last_claim
FROM {{rounded_quotients}}
