SELECT bill.event_id AS due_event_id, payment.event_id AS paid_event_id, policy_number, due_date,
       bill.amount AS billed, payment.amount AS paid
FROM raw_premium_events AS bill JOIN raw_premium_events AS payment USING (policy_number, due_date)
WHERE bill.event_type = 'PREMIUM_DUE' AND payment.event_type = 'PREMIUM_PAID'
  AND payment.event_timestamp BETWEEN bill.event_timestamp - INTERVAL 240 HOURS
                                  AND bill.event_timestamp + INTERVAL 1440 HOURS
