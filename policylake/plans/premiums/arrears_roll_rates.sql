WITH banded AS (
    SELECT policy_number, due_date,
           CASE WHEN max(days_overdue) >= 60 THEN 'late_60_plus'
                WHEN max(days_overdue) >= 30 THEN 'late_30_59'
                WHEN max(days_overdue) >= 1 THEN 'late_1_29'
                ELSE 'on_time' END AS band
    FROM raw_premium_events
    WHERE due_date IS NOT NULL
    GROUP BY ALL
),
rolls AS (
    SELECT earlier.band AS from_band, later.band AS to_band, count(*) AS instalments
    FROM banded AS later
    ASOF JOIN banded AS earlier
      ON later.policy_number = earlier.policy_number AND later.due_date > earlier.due_date
    GROUP BY ALL
)
SELECT *, instalments / sum(instalments) OVER (PARTITION BY from_band) AS roll_rate FROM rolls
