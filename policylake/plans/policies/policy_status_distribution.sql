SELECT current_status, policies,
       ((20000 * policies + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM (
    SELECT event_type AS current_status, count(*) AS policies,
           (sum(count(*)) OVER ())::BIGINT AS total
    FROM ({{current_policies}})
    GROUP BY event_type
)
