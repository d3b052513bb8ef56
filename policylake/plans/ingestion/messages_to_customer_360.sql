WITH {{message_verdicts}}, {{history_with_winners}}
SELECT * FROM (
    WITH raw_policy_events AS (FROM policies),
         raw_claim_events AS (FROM claims),
         raw_premium_events AS (FROM premiums)
    {{customer_360}}
)
