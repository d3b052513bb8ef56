SELECT * FROM ({{policy_events_with_spans}}) WHERE next_at = 'infinity'
