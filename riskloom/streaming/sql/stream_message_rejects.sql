SELECT message_id, topic, received_at, payload, reason FROM {{parsed_messages}} WHERE reason IS NOT NULL
