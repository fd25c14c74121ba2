WITH profiles AS (SELECT DISTINCT * FROM customer_profiles),
claims AS (SELECT DISTINCT * FROM claims_history),
children (child_table, parent_table, key) AS (
    SELECT 'claims_history', 'customer_profiles', customer_id FROM claims
    UNION ALL SELECT 'claims_history', 'policy_details', policy_id FROM claims
    UNION ALL SELECT 'claims_history', 'provider_network', provider_id FROM claims
    UNION ALL SELECT 'policy_details', 'customer_profiles', customer_id FROM (SELECT DISTINCT * FROM policy_details)
    UNION ALL SELECT 'customer_transactions', 'customer_profiles', customer_id
        FROM (SELECT DISTINCT * FROM customer_transactions)
    UNION ALL SELECT 'quote_requests', 'customer_profiles', customer_id FROM quote_requests
    UNION ALL SELECT 'customer_profiles', 'customer_credit_data', customer_id FROM profiles
    UNION ALL SELECT 'customer_profiles', 'customer_risk_metrics', customer_id FROM profiles
),
parents AS (SELECT DISTINCT source_table AS parent_table, entity_key AS key, true AS known FROM {{history_rows}})
SELECT child_table, parent_table, count(*) AS child_rows, count(*) - count(key) AS null_keys,
    count(key) FILTER (known IS NULL) AS orphan_rows, count(DISTINCT key) FILTER (known IS NULL) AS orphan_keys
FROM children LEFT JOIN parents USING (parent_table, key)
GROUP BY ALL
