WITH {{message_verdicts}}, {{history_with_winners}}
SELECT * FROM (WITH raw_premium_events AS (FROM premiums) {{premium_collection_rate}})
