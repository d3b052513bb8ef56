WITH known_topics(topic) AS (VALUES ('policy_events'), ('claim_events'), ('premium_events')),
letters AS (
    SELECT original_topic AS topic, 0 AS msg_partition, letter_id AS msg_offset, raw AS payload
    FROM dead_letter_events
),
mended AS (
    WITH payloads AS (FROM letters), {{payload_verdicts}}
    SELECT topic, msg_partition, msg_offset,
           to_json(map(list(field), list(tidy)))::VARCHAR AS payload,
           bool_or(tidy != value) AS repaired
    FROM (
        SELECT *, CASE WHEN stored_as = 'date' THEN replace(value, '/', '-')
                       WHEN field = 'channel' THEN translate(
                           trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                       ELSE value END AS tidy
        FROM readings
    )
    GROUP BY topic, msg_partition, msg_offset
    HAVING count(problem) = 0
),
valid AS (
    WITH payloads AS (FROM mended), {{payload_verdicts}}
    SELECT *, f['event_id'] AS event_id FROM verdicts WHERE stage IS NULL
)
SELECT topic AS original_topic, event_id, msg_offset AS letter_id, f['event_type'] AS event_type,
       epoch_ms(f['event_timestamp']::BIGINT)::TIMESTAMPTZ AS event_timestamp,
       f['policy_number'] AS policy_number, f['customer_id'] AS customer_id, repaired
FROM valid ANTI JOIN ({{all_events}}) USING (topic, event_id)
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY topic, event_id)
