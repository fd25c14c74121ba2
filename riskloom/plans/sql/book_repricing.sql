WITH to_price AS (
    SELECT *, 250000::DOUBLE AS requested_coverage, 1000::DOUBLE AS requested_deductible, 5 AS vehicle_age
    FROM {{customer_consolidated}}
)
SELECT customer_id, age, region_risk_zone, credit_score, quote.* FROM {{premiums}}
