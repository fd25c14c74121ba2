WITH to_price AS (FROM quote_requests LEFT JOIN {{materialize_customer_view}} USING (customer_id))
SELECT CASE WHEN event_timestamp IS NULL THEN 'unknown' ELSE coalesce(underwriting_tier, 'unscored') END AS tier,
    count(*) AS quotes, count(DISTINCT customer_id) AS customers,
    sum(annual::DECIMAL(15, 2))::DECIMAL(25, 2) AS total_annual_premium,
    min(annual)::DECIMAL(15, 2) AS min_annual_premium, max(annual)::DECIMAL(15, 2) AS max_annual_premium
FROM {{premiums}}
GROUP BY ALL
