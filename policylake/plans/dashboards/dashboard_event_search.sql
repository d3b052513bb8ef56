SELECT event_id, event_type, event_timestamp, policy_number, customer_id, product_code, channel,
       annual_premium
FROM raw_policy_events JOIN dim_product USING (product_code)
WHERE event_timestamp >= '2024-05-15' AND event_timestamp < '2024-08-10'
  AND event_type IN ('POLICY_ISSUED', 'POLICY_RENEWED')
  AND product_type = 'HEALTH'
  AND channel IN ('AGENT', 'DIGITAL')
