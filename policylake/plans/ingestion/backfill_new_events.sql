WITH {{outbox_verdicts}}
SELECT * EXCLUDE (source_partition, source_offset), source_offset AS outbox_seq
FROM ({{winning_premium_events}})
ANTI JOIN raw_premium_events USING (event_id)
