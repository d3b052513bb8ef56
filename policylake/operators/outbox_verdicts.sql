-- Common table expressions: `verdicts` on each outbox row, and `winners`, the first valid row of
-- each event id. The offset is the row's outbox_seq.
known_topics(topic) AS (VALUES ('policy_events'), ('claim_events'), ('premium_events')),
payloads(topic, msg_partition, msg_offset, payload) AS (
    SELECT 'policy_events', 0, outbox_seq, to_json(o)::VARCHAR FROM policy_outbox AS o
    UNION ALL
    SELECT 'claim_events', 0, outbox_seq, to_json(o)::VARCHAR FROM claim_outbox AS o
    UNION ALL
    SELECT 'premium_events', 0, outbox_seq, to_json(o)::VARCHAR FROM premium_outbox AS o
),
{{payload_verdicts}},
winners AS (
    SELECT * FROM verdicts
    WHERE stage IS NULL
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY topic, f['event_id'])
)
