WITH {{message_verdicts}}
{{winning_claim_events}}
