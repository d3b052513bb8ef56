WITH marked AS (
    SELECT *, (event_type, customer_id, product_code, coverage_amount, annual_premium) AS terms,
           terms IS DISTINCT FROM lag(terms) OVER (
               PARTITION BY policy_number ORDER BY event_timestamp, event_id) AS opens
    FROM raw_policy_events
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY policy_number ORDER BY event_timestamp, event_id) AS version_no
    FROM marked
),
versions AS (
    SELECT policy_number, version_no, event_type AS status, customer_id, product_code,
           coverage_amount, annual_premium, min(event_timestamp) AS valid_from, count(*) AS events
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (events),
       lead(valid_from) OVER (PARTITION BY policy_number ORDER BY version_no) AS valid_to, events
FROM versions
