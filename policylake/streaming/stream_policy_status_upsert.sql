SELECT policy_number, customer_id, product_code, channel, event_type AS current_status,
       coverage_amount, annual_premium, event_timestamp AS last_event_at, event_id AS last_event_id
FROM ({{current_policies}})
