WITH lapses AS (SELECT * FROM raw_policy_events WHERE event_type = 'POLICY_LAPSED'),
counts AS (
    SELECT threshold_days, count(DISTINCT flag.policy_number) AS flagged_policies,
           (SELECT count(DISTINCT policy_number) FROM lapses) AS lapsed_policies,
           count(DISTINCT lapses.policy_number) AS caught_policies
    FROM (VALUES (5), (15), (30), (45)) AS thresholds(threshold_days)
    LEFT JOIN raw_premium_events AS flag ON days_overdue >= threshold_days
    LEFT JOIN lapses
        ON lapses.policy_number = flag.policy_number
       AND lapses.event_timestamp > flag.event_timestamp
       AND lapses.event_timestamp <= flag.event_timestamp + INTERVAL 2160 HOURS
    GROUP BY threshold_days
)
SELECT *, caught_policies / nullif(flagged_policies, 0) AS hit_rate,
       caught_policies / nullif(lapsed_policies, 0) AS catch_rate
FROM counts
