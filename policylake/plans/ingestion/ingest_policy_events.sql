WITH {{message_verdicts}}
{{winning_policy_events}}
