SELECT f['event_id'] AS event_id, f['event_type'] AS event_type,
       epoch_ms(f['event_timestamp']::BIGINT)::TIMESTAMPTZ AS event_timestamp,
       f['policy_number'] AS policy_number, f['customer_id'] AS customer_id,
       f['due_date']::DATE AS due_date, f['payment_date']::DATE AS payment_date,
       f['amount']::BIGINT AS amount, f['payment_method'] AS payment_method,
       f['days_overdue']::INTEGER AS days_overdue, days_overdue >= 30 AS is_lapse_risk,
       msg_partition AS source_partition, msg_offset AS source_offset
FROM winners
WHERE topic = 'premium_events'
