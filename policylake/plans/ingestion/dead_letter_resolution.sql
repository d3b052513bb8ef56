WITH known_topics(topic) AS (VALUES ('policy_events'), ('claim_events'), ('premium_events')),
payloads(topic, msg_partition, msg_offset, payload) AS (
    SELECT original_topic, 0, letter_id, raw FROM dead_letter_events
),
{{payload_verdicts}},
named AS (
    SELECT msg_offset AS letter_id, text AS event_id
    FROM members
    WHERE field = 'event_id' AND type = 'VARCHAR'
)
SELECT original_topic, split_part(reason, ': ', 1) AS stage,
       CASE WHEN named.event_id IS NULL THEN 'unidentified'
            WHEN stored.event_id IS NULL THEN 'missing'
            WHEN ingested_at > rejected_at THEN 'stored_since'
            ELSE 'stored_before' END AS resolution,
       count(*) AS letters, count(DISTINCT named.event_id) AS events,
       min(rejected_at) AS first_rejected_at
FROM dead_letter_events
LEFT JOIN named USING (letter_id)
LEFT JOIN ({{all_events}}) AS stored
       ON stored.topic = original_topic AND stored.event_id = named.event_id
GROUP BY ALL
