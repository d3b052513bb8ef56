-- Each policy event with whether it leaves the policy active, and the time of the next event.
SELECT *,
       event_type NOT IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED') AS active,
       lead(event_timestamp, 1, 'infinity') OVER (
           PARTITION BY policy_number ORDER BY event_timestamp, event_id) AS next_at
FROM raw_policy_events
