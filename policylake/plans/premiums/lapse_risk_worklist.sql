WITH at_risk AS (
    SELECT policy_number, due_date, max(days_overdue) AS worst
    FROM raw_premium_events
    WHERE due_date IS NOT NULL
    GROUP BY ALL
    HAVING worst >= 30 AND bool_and(event_type != 'PREMIUM_PAID')
)
SELECT policy_number, customer_id, agent_id, annual_premium, count(*) AS instalments_at_risk,
       min(due_date) AS oldest_due_date, max(worst) AS worst_days_overdue
FROM at_risk JOIN ({{current_policies}}) USING (policy_number)
WHERE active
GROUP BY ALL
