WITH {{message_verdicts}}
{{winning_premium_events}}
