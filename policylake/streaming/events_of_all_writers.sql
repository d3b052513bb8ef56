-- Every row that the concurrent writers may leave: each stored event, and each valid copy of others.
WITH known_topics(topic) AS (VALUES ('policy_events'), ('claim_events'), ('premium_events')),
payloads(topic, msg_partition, msg_offset, payload) AS (
    SELECT topic, msg_partition, msg_offset, try(decode(msg_value)) FROM topic_messages
    UNION
    SELECT 'premium_events', -1, outbox_seq, to_json(o)::VARCHAR FROM premium_outbox AS o
    UNION
    SELECT original_topic, -2, letter_id, raw FROM dead_letter_events
),
{{payload_verdicts}},
stored AS (SELECT topic, event_id FROM ({{all_events}})),
copies AS (
    SELECT topic, f['event_id'] AS event_id, 1::BIGINT AS rows_added,
           epoch_ms(f['event_timestamp']::BIGINT)::TIMESTAMPTZ AS event_timestamp,
           f['customer_id'] AS customer_id
    FROM verdicts
    WHERE stage IS NULL
)
SELECT * FROM copies ANTI JOIN stored USING (topic, event_id)
UNION
SELECT *, 0, NULL, NULL FROM stored
