WITH {{message_verdicts}}
SELECT topic, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(place) > 0 AS expected
FROM members
JOIN payloads USING (topic, msg_partition, msg_offset)
LEFT JOIN declared USING (topic, field)
GROUP BY ALL
