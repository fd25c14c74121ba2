WITH ranked AS (
    SELECT *, row_number() OVER (cell ORDER BY ms NULLS LAST) - 1 = count(ms) OVER cell * 99 // 100 AS is_p99
    FROM {{logged_requests}}
    WINDOW cell AS (PARTITION BY feature_service, batch_size)
)
SELECT feature_service,
    max(ms) FILTER (is_p99 AND batch_size = 1) AS p99_batch_1, max(ms) FILTER (is_p99 AND batch_size = 5) AS p99_batch_5,
    max(ms) FILTER (is_p99 AND batch_size = 10) AS p99_batch_10, max(ms) FILTER (is_p99 AND batch_size = 25) AS p99_batch_25,
    max(ms) FILTER (is_p99 AND batch_size = 50) AS p99_batch_50, max(ms) FILTER (is_p99 AND batch_size = 100) AS p99_batch_100,
    max(ms) FILTER (is_p99 AND batch_size = 500) AS p99_batch_500,
    avg(ms) FILTER (concurrency = 1) AS mean_concurrency_1, avg(ms) FILTER (concurrency = 5) AS mean_concurrency_5,
    avg(ms) FILTER (concurrency = 10) AS mean_concurrency_10, avg(ms) FILTER (concurrency = 25) AS mean_concurrency_25,
    avg(ms) FILTER (concurrency = 50) AS mean_concurrency_50, avg(ms) FILTER (concurrency = 100) AS mean_concurrency_100
FROM ranked
GROUP BY feature_service
