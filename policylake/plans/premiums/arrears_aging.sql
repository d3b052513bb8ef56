WITH known AS (
    SELECT * FROM raw_premium_events WHERE event_timestamp < '2025-01-01' AND due_date <= '2024-12-31'
),
bills AS (
    SELECT * FROM known
    WHERE event_type = 'PREMIUM_DUE'
    QUALIFY row_number() OVER (
        PARTITION BY policy_number, due_date ORDER BY event_timestamp, event_id) = 1
),
payments AS (
    SELECT policy_number, due_date, sum(amount) AS paid FROM known
    WHERE event_type = 'PREMIUM_PAID'
    GROUP BY ALL
),
debts AS (
    SELECT customer_id, due_date, DATE '2024-12-31' - due_date AS age,
           amount - coalesce(paid, 0) AS debt
    FROM bills LEFT JOIN payments USING (policy_number, due_date)
)
SELECT customer_id, count(*) AS open_instalments, min(due_date) AS oldest_due_date,
       sum(if(age // 30 = 0, debt, 0))::BIGINT AS owed_0_29,
       sum(if(age // 30 = 1, debt, 0))::BIGINT AS owed_30_59,
       sum(if(age // 30 = 2, debt, 0))::BIGINT AS owed_60_89,
       sum(if(age // 30 > 2, debt, 0))::BIGINT AS owed_90_plus
FROM debts
WHERE debt > 0
GROUP BY customer_id
