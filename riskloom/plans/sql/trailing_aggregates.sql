SELECT transaction_id, customer_id, event_timestamp, (sum(amount) OVER last_day)::DECIMAL(25, 2) AS amount_sum_24h,
    avg(amount) OVER last_day AS amount_avg_24h, count(*) OVER last_hour AS txn_count_1h
FROM (SELECT DISTINCT * FROM customer_transactions)
WINDOW last_day AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp) RANGE 86399999999 PRECEDING),
    last_hour AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp) RANGE 3599999999 PRECEDING)
