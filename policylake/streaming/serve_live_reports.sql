WITH first_copies AS MATERIALIZED (
    WITH {{message_verdicts}}
    SELECT *, 1 + (sent_at >= TIMESTAMPTZ '2025-07-01')::INT AS wave
    FROM verdicts
    WHERE stage IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, f['event_id'] ORDER BY wave, msg_partition, msg_offset) = 1
)
SELECT 0 AS waves_done, * FROM (WITH winners AS (FROM first_copies WHERE wave <= 0), {{dashboard_of_winners}})
UNION ALL
SELECT 1, * FROM (WITH winners AS (FROM first_copies WHERE wave <= 1), {{dashboard_of_winners}})
UNION ALL
SELECT 2, * FROM (WITH winners AS (FROM first_copies WHERE wave <= 2), {{dashboard_of_winners}})
