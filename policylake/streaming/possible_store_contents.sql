-- Every row that a streamed store may hold. Which copy of an event arrives first is open.
WITH {{message_verdicts}}
SELECT DISTINCT 'raw_' || topic AS destination, f['event_id'] AS record_key, stage,
       epoch_ms(f['event_timestamp']::BIGINT)::TIMESTAMPTZ AS event_timestamp
FROM verdicts
WHERE stage IS NULL
UNION ALL
SELECT 'dead_letter_events', concat_ws('/', topic, msg_partition, msg_offset), stage, NULL
FROM verdicts
WHERE stage IS NOT NULL
