WITH runs AS (SELECT *, regexp_extract_all(customer_id, '[0-9]+') AS runs FROM quote_requests),
repairs AS (
    SELECT *, CASE WHEN len(runs) = 1
        THEN 'CUST' || repeat('0', greatest(8 - length(ltrim(runs[1], '0')), 0)) || ltrim(runs[1], '0') END AS customer_key
    FROM runs
)
SELECT request_id, customer_id, customer_key, coalesce(customer_key <> customer_id, false) AS repaired,
    coalesce(customer_key IN (SELECT customer_id FROM customer_profiles), false) AS is_known
FROM repairs
