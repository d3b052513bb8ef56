WITH checks AS (
    SELECT policy_number, annual_premium AS weight,
           date_trunc('month', event_timestamp) AS cohort, unnest([3, 6, 13, 25]) AS months_after
    FROM ({{policy_issues}})
)
SELECT cohort::DATE AS cohort_month, months_after, count(*) AS issued,
       count(*) FILTER (active) AS persisting, persisting / issued AS persistency,
       sum(if(active, weight, 0)) / nullif(sum(weight), 0) AS premium_persistency
FROM (SELECT *, cohort + to_months(months_after) AS check_at FROM checks)
JOIN ({{policy_events_with_spans}}) USING (policy_number)
WHERE check_at <= '2025-01-01' AND event_timestamp < check_at AND next_at >= check_at
GROUP BY cohort, months_after
