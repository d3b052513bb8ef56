WITH {{message_verdicts}}
SELECT topic, event_id, len(contents) AS messages, versions, partition_count,
       array_to_string(list_filter(map_keys(contents[1]), lambda field: list_bool_or(
           list_transform(contents, lambda other: other[field] IS DISTINCT FROM contents[1][field])
       )), ',') AS differing_fields
FROM (
    SELECT topic, f['event_id'] AS event_id, list(f) AS contents, count(DISTINCT f) AS versions,
           count(DISTINCT msg_partition) AS partition_count
    FROM verdicts
    WHERE stage IS NULL
    GROUP BY ALL
)
WHERE versions > 1
