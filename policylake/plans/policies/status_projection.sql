WITH RECURSIVE
states(state) AS (VALUES ('ACTIVE'), ('POLICY_LAPSED'), ('POLICY_SURRENDERED'), ('POLICY_CANCELLED')),
seen AS (
    SELECT cut_off, if(active, 'ACTIVE', event_type) AS state,
           lead(state) OVER (PARTITION BY policy_number ORDER BY cut_off) AS next_state
    FROM generate_series(TIMESTAMPTZ '2024-01-01', '2025-01-01', INTERVAL 1 MONTH) AS m(cut_off)
    JOIN ({{policy_events_with_spans}}) ON event_timestamp < cut_off AND next_at >= cut_off
),
chances AS (
    SELECT state, next_state, count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM seen
    WHERE next_state IS NOT NULL
    GROUP BY state, next_state
),
projected(months_ahead, state, policies) AS (
    SELECT 0, state, count(*)::DOUBLE FROM seen WHERE cut_off = '2025-01-01' GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, coalesce(next_state, state), sum(policies * coalesce(chance, 1))
    FROM projected LEFT JOIN chances USING (state)
    WHERE months_ahead < 36
    GROUP BY ALL
)
SELECT months_ahead, state, coalesce(policies, 0) AS expected_policies
FROM (SELECT state, unnest(range(1, 37))::INTEGER AS months_ahead FROM states)
LEFT JOIN projected USING (months_ahead, state)
