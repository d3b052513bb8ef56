SELECT claim_id, s.claim_type, s.event_timestamp AS submitted_at,
       s.event_timestamp + INTERVAL 720 HOURS AS deadline_at, d.event_timestamp AS decided_at
FROM ({{claim_submissions}}) AS s LEFT JOIN ({{claim_decisions}}) AS d USING (claim_id)
WHERE deadline_at < (SELECT max(event_timestamp) FROM raw_claim_events)
  AND (decided_at IS NULL OR decided_at > deadline_at)
