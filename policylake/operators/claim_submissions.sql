SELECT * FROM raw_claim_events
WHERE event_type = 'CLAIM_SUBMITTED'
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_timestamp, event_id) = 1
