SELECT CASE WHEN created_at >= TIMESTAMP '2025-06-16' THEN 2 ELSE 1 END AS load_no,
    event_timestamp::DATE AS event_date, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount
FROM (SELECT DISTINCT * FROM customer_transactions)
GROUP BY ALL
