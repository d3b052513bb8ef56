WITH earlier AS (
    SELECT * FROM ({{policy_events_with_spans}}) WHERE event_timestamp < '2024-07-01'
),
known_then AS (
    SELECT * FROM earlier
    WHERE ingested_at < '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY policy_number ORDER BY event_timestamp DESC, event_id DESC) = 1
)
SELECT policy_number, t.event_type AS status_then, n.event_type AS status_now, n.customer_id,
       n.coverage_amount, n.annual_premium, n.active != coalesce(t.active, false) AS restated
FROM earlier AS n LEFT JOIN known_then AS t USING (policy_number)
WHERE n.next_at >= '2024-07-01' AND (n.active OR t.active)
