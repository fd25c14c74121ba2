WITH objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS body,
        CASE topic WHEN 'claims' THEN ['claim_id', 'customer_id', 'claim_type', 'status', 'event_timestamp']
            ELSE ['transaction_id', 'customer_id', 'transaction_type', 'merchant_category', 'event_timestamp'] END AS names,
        json_extract(body, CASE topic WHEN 'claims' THEN 'claim_amount' ELSE 'amount' END) AS given_amount
    FROM topic_messages
),
fields AS (
    SELECT *, [CASE WHEN json_type(body, n) = 'VARCHAR' THEN json_extract_string(body, n) END FOR n IN names] AS texts
    FROM objects
),
times AS (
    SELECT *, regexp_extract(
        texts[5], '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS t
    FROM fields
)
SELECT message_id, topic, received_at, payload, texts[1] AS id, texts[2] AS customer_id, texts[3] AS kind, texts[4] AS detail,
    CASE WHEN json_type(given_amount) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN given_amount::DOUBLE END AS amount,
    TRY_CAST(t.clock AS TIMESTAMP) - to_minutes(
        coalesce(60 * TRY_CAST(t.sign || t.hours AS INTEGER) + TRY_CAST(t.sign || t.minutes AS INTEGER), 0)
    ) AS event_timestamp,
    CASE
        WHEN topic NOT IN ('transactions', 'claims') THEN 'unknown_topic'
        WHEN body IS NULL THEN 'malformed'
        WHEN coalesce(id, '') = '' OR coalesce(customer_id, '') = '' THEN 'missing_key'
        WHEN event_timestamp IS NULL THEN 'bad_time'
    END AS reason
FROM times
