WITH keys AS (
    SELECT topic, msg_partition, msg_key, count(*) AS sent, sum(octet_length(msg_value)) AS bytes
    FROM (SELECT DISTINCT * FROM topic_messages)
    GROUP BY ALL
)
SELECT topic, msg_partition, sum(sent)::BIGINT AS messages,
       coalesce(sum(bytes), 0)::BIGINT AS value_bytes, count(msg_key) AS distinct_keys,
       first(msg_key ORDER BY sent DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
       max(if(msg_key IS NULL, 0, sent)) AS top_key_messages,
       messages / avg(sum(sent)) OVER (PARTITION BY topic) AS load_ratio
FROM keys
GROUP BY topic, msg_partition
