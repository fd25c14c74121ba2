-- Every row of the eight event tables, with whether all of its text fits the warehouse's widths.
SELECT 'customer_profiles' AS table_name, row_id::VARCHAR AS identity, customer_id AS entity, event_timestamp, created_at,
    17 AS column_count,
    greatest(length(customer_id) - 20, length(gender) - 10, length(marital_status) - 20, length(occupation) - 50,
        length(education_level) - 50, length(state) - 2, length(zip_code) - 10, length(urban_rural) - 20,
        length(loyalty_tier) - 20) <= 0 AS fits
FROM customer_profiles
UNION ALL
SELECT 'customer_credit_data', row_id::VARCHAR, customer_id, event_timestamp, created_at, 15, length(customer_id) <= 20
FROM customer_credit_data
UNION ALL
SELECT 'customer_risk_metrics', row_id::VARCHAR, customer_id, event_timestamp, created_at, 18, length(customer_id) <= 20
FROM customer_risk_metrics
UNION ALL
SELECT 'policy_details', row_id::VARCHAR, policy_id, event_timestamp, created_at, 25,
    greatest(length(policy_id) - 20, length(customer_id) - 20, length(policy_type) - 20,
        length(policy_start_date) - 20, length(vehicle_make) - 50) <= 0
FROM policy_details
UNION ALL
SELECT 'claims_history', row_id::VARCHAR, claim_id, event_timestamp, created_at, 30,
    greatest(length(claim_id) - 20, length(customer_id) - 20, length(policy_id) - 20, length(provider_id) - 20,
        length(referring_provider_id) - 20, length(claim_type) - 30, length(claim_subtype) - 30,
        length(claim_status) - 20, length(adjuster_id) - 20) <= 0
FROM claims_history
UNION ALL
SELECT 'lab_results', row_id::VARCHAR, customer_id, event_timestamp, created_at, 26,
    greatest(length(test_provider) - 80, length(customer_id), length(latest_test_date), length(bmi_category),
        length(smoker_status), length(blood_pressure_category), length(cholesterol_category),
        length(diabetes_risk_level), length(glucose_category), length(a1c_category), length(ldl_category),
        length(hdl_category), length(triglycerides_category), length(health_trend_6m), length(risk_trend_6m)) <= 20
FROM lab_results
UNION ALL
SELECT 'provider_network', row_id::VARCHAR, provider_id, event_timestamp, created_at, 20,
    greatest(length(provider_id) - 20, length(provider_name) - 200, length(provider_type) - 50,
        length(specialty) - 100, length(network_status) - 20, length(state) - 2, length(region) - 50,
        length(urban_rural) - 20) <= 0
FROM provider_network
UNION ALL
SELECT 'customer_transactions', transaction_id, transaction_id, event_timestamp, created_at, 22,
    greatest(length(transaction_id) - 20, length(customer_id) - 20, length(merchant_id) - 20, length(currency) - 5,
        length(transaction_type) - 20, length(channel) - 20, length(merchant_category) - 50,
        length(merchant_country) - 50, length(device_type) - 20, length(ip_country) - 50) <= 0
FROM customer_transactions
