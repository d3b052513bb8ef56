WITH {{outbox_verdicts}}
SELECT topic, msg_offset AS outbox_seq, f['event_id'] AS event_id,
       nullif(rule_errors, '') AS rule_errors, nullif(unfit_columns, '') AS unfit_columns
FROM verdicts
WHERE stage IS NOT NULL
