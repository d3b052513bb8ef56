WITH known_topics(topic) AS (VALUES ('commission_events')),
payloads AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, try(decode(msg_value)) AS payload
    FROM topic_messages SEMI JOIN known_topics USING (topic)
),
{{payload_verdicts}}
SELECT f['event_id'] AS event_id, f['event_type'] AS event_type,
       epoch_ms(f['event_timestamp']::BIGINT)::TIMESTAMPTZ AS event_timestamp,
       f['policy_number'] AS policy_number, f['customer_id'] AS customer_id,
       f['agent_id'] AS agent_id, f['premium_amount']::BIGINT AS premium_amount,
       f['commission_amount']::BIGINT AS commission_amount, f['memo'] AS memo,
       premium_amount - commission_amount AS net_premium
FROM verdicts
WHERE stage IS NULL
QUALIFY row_number() OVER (PARTITION BY f['event_id'] ORDER BY msg_partition, msg_offset) = 1
