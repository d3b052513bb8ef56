SELECT c.event_id, claim_id, c.policy_number, p.event_type AS policy_status, coverage_amount,
       c.customer_id = p.customer_id AS claimant_is_owner,
       CASE WHEN c.policy_number NOT IN (SELECT policy_number FROM raw_policy_events)
                THEN 'unknown_policy'
            WHEN active IS NULL THEN 'not_yet_issued'
            WHEN NOT active THEN 'ended'
            WHEN claim_amount > coverage_amount THEN 'over_coverage'
            ELSE 'covered' END AS verdict
FROM raw_claim_events AS c
LEFT JOIN ({{policy_events_with_spans}}) AS p
    ON p.policy_number = c.policy_number
   AND p.event_timestamp <= c.event_timestamp AND next_at > c.event_timestamp
WHERE c.event_type = 'CLAIM_SUBMITTED'
