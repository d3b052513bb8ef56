SELECT source, event_id, customer_id, event_type, event_timestamp,
       row_number() OVER in_order AS seq_no,
       CASE WHEN source = 'premium' AND event_type = 'PREMIUM_PAID' THEN amount
            WHEN source = 'claim' AND event_type = 'CLAIM_PAID' THEN -approved_amount
            ELSE 0 END AS cash,
       (sum(cash) OVER in_order)::BIGINT AS balance,
       lag(event_timestamp) OVER in_order AS previous_at
FROM ({{all_events}})
WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_timestamp, source, event_id)
