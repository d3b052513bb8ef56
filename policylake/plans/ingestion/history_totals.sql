SELECT 'policy' AS source, count(*) AS stored_rows, count(DISTINCT event_id) AS stored_ids,
       sum(annual_premium)::BIGINT AS amount_total, max(ingested_at) AS last_ingested_at
FROM raw_policy_events
UNION ALL
SELECT 'claim', count(*), count(DISTINCT event_id), sum(claim_amount)::BIGINT, max(ingested_at)
FROM raw_claim_events
UNION ALL
SELECT 'premium', count(*), count(DISTINCT event_id), sum(amount)::BIGINT, max(ingested_at)
FROM raw_premium_events
