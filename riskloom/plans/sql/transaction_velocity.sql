SELECT transaction_id, customer_id, event_timestamp,
    count(*) OVER (in_time RANGE BETWEEN 3599999999 PRECEDING AND 1 PRECEDING) AS txn_count_last_hour,
    count(*) OVER (in_time RANGE BETWEEN 86399999999 PRECEDING AND 1 PRECEDING) AS txn_count_last_24h
FROM (SELECT DISTINCT * FROM customer_transactions)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp))
