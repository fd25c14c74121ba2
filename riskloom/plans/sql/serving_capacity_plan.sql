WITH calls AS (
    SELECT DISTINCT log_id, request_timestamp, coalesce((len(list_distinct(entity_keys)) + 39) // 40, 0) AS reads,
        epoch_us(request_timestamp) AS started,
        CASE WHEN isfinite(latency_ms) AND latency_ms > 0 THEN ceil(latency_ms) * 1000 END AS duration
    FROM request_logs
    WHERE request_timestamp IS NOT NULL
),
seconds AS (
    SELECT date_trunc('second', request_timestamp) AS tick, count(*) AS calls, sum(reads) AS reads FROM calls GROUP BY ALL
),
-- The number of running calls can only be at its greatest when the hour begins or a call starts.
instants AS (
    SELECT DISTINCT date_trunc('hour', request_timestamp) AS window_start,
        unnest([started, epoch_us(date_trunc('hour', request_timestamp))]) AS instant
    FROM calls
),
running AS (
    SELECT window_start, instant, count(log_id) AS in_flight
    FROM instants LEFT JOIN calls ON started <= instant AND instant::DOUBLE < started + duration
    GROUP BY ALL
),
hours AS (
    SELECT date_trunc('hour', tick) AS window_start, sum(calls)::BIGINT AS requests, sum(reads)::BIGINT AS store_reads,
        max(calls) AS peak_requests_per_second, max(reads)::BIGINT AS peak_reads_per_second,
        sum(greatest(calls - 15, 0))::BIGINT AS requests_over_limit
    FROM seconds
    GROUP BY ALL
)
FROM hours JOIN (SELECT window_start, max(in_flight) AS peak_in_flight FROM running GROUP BY ALL) USING (window_start)
