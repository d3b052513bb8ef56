WITH instalments AS (
    SELECT policy_number, due_date, max(days_overdue) AS worst,
           row_number() OVER (PARTITION BY policy_number ORDER BY due_date DESC) AS from_last
    FROM raw_premium_events
    WHERE due_date IS NOT NULL
    GROUP BY policy_number, due_date
),
late AS (
    SELECT *, from_last - row_number() OVER (PARTITION BY policy_number ORDER BY from_last) AS run
    FROM instalments
    WHERE worst > 0
)
SELECT policy_number, min(due_date) AS first_due_date, max(due_date) AS last_due_date,
       count(*) AS instalments, max(worst) AS worst_days_overdue, min(from_last) = 1 AS ongoing
FROM late
GROUP BY policy_number, run
HAVING count(*) >= 2
