SELECT f['event_id'] AS event_id, f['event_type'] AS event_type,
       epoch_ms(f['event_timestamp']::BIGINT)::TIMESTAMPTZ AS event_timestamp,
       f['policy_number'] AS policy_number, f['customer_id'] AS customer_id,
       f['product_code'] AS product_code, f['product_name'] AS product_name,
       f['coverage_amount']::BIGINT AS coverage_amount,
       f['annual_premium']::BIGINT AS annual_premium,
       f['policy_start_date']::DATE AS policy_start_date,
       f['policy_end_date']::DATE AS policy_end_date,
       f['agent_id'] AS agent_id, f['channel'] AS channel,
       msg_partition AS source_partition, msg_offset AS source_offset
FROM winners
WHERE topic = 'policy_events'
