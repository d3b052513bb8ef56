SELECT original_topic, split_part(reason, ': ', 1) AS stage,
       CASE WHEN contains(reason, ': ') AND stage != 'json_parse_error'
            THEN substr(reason, length(stage) + 3) END AS detail,
       count(*) AS letters, count(DISTINCT raw) AS payloads,
       min(rejected_at) AS first_at, max(rejected_at) AS last_at
FROM dead_letter_events
GROUP BY ALL
