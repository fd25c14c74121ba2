-- Prices the rows of the enclosing statement's "to_price". Printing a double rounds its exact binary value.
WITH inputs AS (
    SELECT *, coalesce(age, 35) AS a, coalesce(credit_score, 700) AS c, coalesce(vehicle_age, 3) AS v,
        CASE WHEN NOT isnan(requested_coverage) THEN requested_coverage ELSE 100000 END AS coverage,
        CASE WHEN NOT isnan(requested_deductible) THEN requested_deductible ELSE 500 END AS deductible
    FROM to_price
),
factors AS (
    SELECT *,
        CASE WHEN a < 25 THEN 1.4 WHEN a < 30 THEN 1.1 WHEN a <= 65 THEN 1.0 WHEN a <= 75 THEN 1.2 ELSE 1.5
            END::DOUBLE AS age_factor,
        CASE region_risk_zone WHEN 1 THEN 0.85 WHEN 2 THEN 0.95 WHEN 4 THEN 1.15 WHEN 5 THEN 1.35 ELSE 1.0
            END::DOUBLE AS location_factor,
        CASE WHEN v <= 2 THEN 1.15 WHEN v <= 5 THEN 1.0 WHEN v <= 10 THEN 0.9 ELSE 0.85 END::DOUBLE AS vehicle_age_factor,
        least(greatest(0.8 + (coverage / 500000) * 0.4, 0.8), 1.4) AS coverage_factor,
        least(greatest(1 - deductible / 5000, 0.7), 1) AS deductible_credit,
        CASE WHEN c >= 800 THEN 0.85 WHEN c >= 700 THEN 1.0 WHEN c >= 600 THEN 1.15 ELSE 1.35 END::DOUBLE AS by_credit
    FROM inputs
),
amounts AS (
    SELECT *,
        printf('%.2f', 800 * age_factor * location_factor * vehicle_age_factor * coverage_factor * deductible_credit
            )::DOUBLE AS base,
        printf('%.2f', base * by_credit)::DOUBLE AS annual
    FROM factors
)
SELECT *, {
    age_factor: age_factor, location_factor: location_factor, vehicle_age_factor: vehicle_age_factor,
    coverage_factor: coverage_factor, deductible_credit: deductible_credit, estimated_base_premium: base,
    estimated_monthly_premium: printf('%.2f', annual / 12)::DOUBLE, estimated_annual_premium: annual
} AS quote
FROM amounts
