SELECT policy_number, due_date,
       first(amount ORDER BY event_timestamp, event_id) FILTER (NOT is_payment) AS billed,
       count(*) FILTER (is_payment) AS payments,
       sum(if(is_payment, amount, 0))::BIGINT AS paid,
       CASE WHEN billed IS NULL THEN 'unbilled' WHEN payments = 0 THEN 'unpaid'
            WHEN paid < billed THEN 'underpaid' WHEN paid > billed THEN 'overpaid'
            ELSE 'settled' END AS status,
       (max(payment_date) FILTER (is_payment) - due_date)::INTEGER AS days_late
FROM (SELECT *, event_type = 'PREMIUM_PAID' AS is_payment FROM raw_premium_events)
WHERE due_date IS NOT NULL AND (is_payment OR event_type = 'PREMIUM_DUE')
GROUP BY policy_number, due_date
