SELECT * EXCLUDE (last_event_id) FROM ({{stream_policy_status_upsert}})
