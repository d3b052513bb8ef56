SELECT * EXCLUDE (refresh_action) FROM ({{refresh_claim_analysis}})
