WITH histories AS (
    WITH {{message_verdicts}}, {{history_with_winners}}
    SELECT policy_number,
           last(event_type ORDER BY event_timestamp, event_id)
               IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
           AND max(event_timestamp)
               < min(event_timestamp) FILTER (event_type = 'POLICY_ISSUED') + INTERVAL 365 DAYS AS early
    FROM policies
    GROUP BY policy_number
)
SELECT agent_id, count(*) AS commissions, sum(commission_amount)::BIGINT AS booked_amount,
       count(DISTINCT policy_number) FILTER (early) AS clawback_policies,
       coalesce(sum(commission_amount) FILTER (early), 0)::BIGINT AS clawback_amount,
       booked_amount - clawback_amount AS net_amount
FROM ({{register_event_type}}) LEFT JOIN histories USING (policy_number)
WHERE event_type = 'COMMISSION_BOOKED'
GROUP BY agent_id
