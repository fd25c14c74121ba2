WITH marked AS (
    SELECT *, max(event_timestamp) OVER arrived_before - INTERVAL 5 MINUTE AS watermark_time
    FROM {{parsed_messages}}
    WHERE reason IS NULL
    WINDOW arrived_before AS (
        PARTITION BY topic ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT message_id, topic, event_timestamp, watermark_time,
    (epoch_us(watermark_time) - epoch_us(event_timestamp)) // 1000000 AS seconds_late
FROM marked
WHERE event_timestamp < watermark_time
