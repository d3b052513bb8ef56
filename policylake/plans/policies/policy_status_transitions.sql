WITH neighbours AS (
    SELECT policy_number, lag(event_type) OVER in_order AS from_status, event_type AS to_status,
           epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_order) AS micros
    FROM raw_policy_events
    WINDOW in_order AS (PARTITION BY policy_number ORDER BY event_timestamp, event_id)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT policy_number) AS policies,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(micros) / 86400e6 AS avg_days
FROM neighbours
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
