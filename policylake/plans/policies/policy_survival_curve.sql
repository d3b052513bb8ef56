WITH spells AS (
    SELECT i.channel, min(e.event_timestamp) AS ended_at,
           (coalesce(ended_at::DATE, DATE '2025-01-01') - i.event_timestamp::DATE)::INTEGER AS days
    FROM ({{policy_issues}}) AS i
    LEFT JOIN ({{policy_events_with_spans}}) AS e
        ON e.policy_number = i.policy_number AND NOT e.active
       AND e.event_timestamp >= i.event_timestamp AND e.event_timestamp < '2025-01-01'
    WHERE i.event_timestamp < '2025-01-01'
    GROUP BY i.policy_number, i.channel, i.event_timestamp
),
steps AS (
    SELECT channel, days AS duration_days, count(ended_at) AS ended,
           (sum(count(*)) OVER (PARTITION BY channel ORDER BY days DESC))::BIGINT AS at_risk
    FROM spells
    GROUP BY channel, days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY channel ORDER BY duration_days) AS survival
FROM steps
WHERE ended > 0
