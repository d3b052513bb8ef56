SELECT * FROM raw_policy_events
WHERE event_type = 'POLICY_ISSUED'
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY event_timestamp, event_id) = 1
