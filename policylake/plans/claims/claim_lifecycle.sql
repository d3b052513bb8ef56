WITH claims AS (
    SELECT claim_id,
           first(policy_number ORDER BY event_timestamp, event_id) AS policy_number,
           first(claim_type ORDER BY event_timestamp, event_id) AS claim_type,
           first(claim_amount ORDER BY event_timestamp, event_id) AS claim_amount,
           last(event_type ORDER BY event_timestamp, event_id) AS current_status,
           count(*) AS events,
           min(event_timestamp) FILTER (event_type = 'CLAIM_SUBMITTED') AS submitted_at,
           sum(if(event_type = 'CLAIM_PAID', approved_amount, 0))::BIGINT AS paid_amount
    FROM raw_claim_events
    GROUP BY claim_id
)
SELECT claims.* EXCLUDE (paid_amount), d.event_type AS decision, d.event_timestamp AS decided_at,
       (decided_at::DATE - submitted_at::DATE)::INTEGER AS days_to_decision, paid_amount
FROM claims LEFT JOIN ({{claim_decisions}}) AS d USING (claim_id)
