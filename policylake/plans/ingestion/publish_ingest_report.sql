WITH {{outbox_verdicts}}, {{history_with_winners}}
SELECT date_trunc('month', event_timestamp) AS report_month,
       count(*) AS events,
       count(*) FILTER (id IS NULL) AS added_events,
       sum(annual_premium) FILTER (event_type = 'POLICY_ISSUED')::BIGINT AS issued_premium,
       sum(approved_amount) FILTER (event_type = 'CLAIM_PAID')::BIGINT AS claims_paid,
       sum(amount) FILTER (event_type = 'PREMIUM_PAID')::BIGINT AS collected_amount
FROM (FROM policies UNION ALL BY NAME FROM claims UNION ALL BY NAME FROM premiums)
GROUP BY ALL
