WITH {{message_verdicts}},
stored AS (
    SELECT topic, event_id, to_json(e) AS fields
    FROM (SELECT * REPLACE (epoch_us(event_timestamp) AS event_timestamp) FROM ({{all_events}})) AS e
),
compared AS (
    SELECT v.topic, sent_at::DATE AS sent_date, fields IS NOT NULL AS found,
           list_bool_and(list_transform(map_keys(f), lambda field:
               (fields ->> field) IS NOT DISTINCT FROM
               if(field = 'event_timestamp', (f['event_timestamp']::BIGINT * 1000)::VARCHAR, f[field])
           )) AS same
    FROM verdicts AS v
    LEFT JOIN stored ON stored.topic = v.topic AND stored.event_id = f['event_id']
    WHERE stage IS NULL
)
SELECT topic, sent_date, count(*) FILTER (NOT found) AS missing,
       count(*) FILTER (same) AS matching, count(*) FILTER (found AND NOT same) AS differing
FROM compared
GROUP BY ALL
