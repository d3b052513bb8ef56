WITH marked AS (
    SELECT *, event_timestamp - INTERVAL 720 HOURS > lag(event_timestamp) OVER (
        PARTITION BY customer_id ORDER BY event_timestamp) AS after_gap
    FROM raw_premium_events
    WHERE days_overdue > 0
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY customer_id ORDER BY event_timestamp) AS episode
    FROM marked
)
SELECT customer_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS events, max(days_overdue) AS worst_days_overdue,
       max(days_overdue) >= 30 AS lapse_risk
FROM numbered
GROUP BY customer_id, episode
