SELECT f['event_id'] AS event_id, f['event_type'] AS event_type,
       epoch_ms(f['event_timestamp']::BIGINT)::TIMESTAMPTZ AS event_timestamp,
       f['claim_id'] AS claim_id, f['policy_number'] AS policy_number,
       f['customer_id'] AS customer_id, f['claim_type'] AS claim_type,
       f['claim_amount']::BIGINT AS claim_amount, f['approved_amount']::BIGINT AS approved_amount,
       f['rejection_reason'] AS rejection_reason, f['days_to_process']::INTEGER AS days_to_process,
       loss_ratio, msg_partition AS source_partition, msg_offset AS source_offset
FROM winners
WHERE topic = 'claim_events'
