-- The end of a query: the dashboard over a store that holds only the `winners`.
raw_policy_events AS ({{winning_policy_events}}),
raw_claim_events AS (SELECT *, NULL::TIMESTAMPTZ AS ingested_at FROM ({{winning_claim_events}})),
raw_premium_events AS ({{winning_premium_events}})
SELECT * FROM ({{sql_views_dashboard}})
