-- Common table expressions: each raw table with the `winners` that it lacks, whose id is null.
policies AS (
    SELECT * FROM raw_policy_events
    UNION ALL BY NAME
    SELECT * FROM ({{winning_policy_events}}) ANTI JOIN raw_policy_events USING (event_id)
),
claims AS (
    SELECT * FROM raw_claim_events
    UNION ALL BY NAME
    SELECT * FROM ({{winning_claim_events}}) ANTI JOIN raw_claim_events USING (event_id)
),
premiums AS (
    SELECT * FROM raw_premium_events
    UNION ALL BY NAME
    SELECT * FROM ({{winning_premium_events}}) ANTI JOIN raw_premium_events USING (event_id)
)
