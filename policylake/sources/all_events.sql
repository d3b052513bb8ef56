SELECT 'policy' AS source, 'policy_events' AS topic, * FROM raw_policy_events
UNION ALL BY NAME
SELECT 'claim' AS source, 'claim_events' AS topic, * FROM raw_claim_events
UNION ALL BY NAME
SELECT 'premium' AS source, 'premium_events' AS topic, * FROM raw_premium_events
