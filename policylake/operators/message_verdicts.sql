-- Common table expressions: `verdicts` on each distinct message, and `winners`, the first valid
-- message of each event id.
known_topics(topic) AS (VALUES ('policy_events'), ('claim_events'), ('premium_events')),
payloads AS (
    SELECT topic, msg_partition, msg_offset, msg_key, msg_value, sent_at,
           try(decode(msg_value)) AS payload, count(*) AS deliveries
    FROM topic_messages
    GROUP BY ALL
),
{{payload_verdicts}},
winners AS (
    SELECT * FROM verdicts
    WHERE stage IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, f['event_id'] ORDER BY msg_partition, msg_offset) = 1
)
