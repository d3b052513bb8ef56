SELECT topic, sent_at::DATE AS sent_date, msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
       count(*) - count(msg_value) AS null_values
FROM (SELECT DISTINCT * FROM topic_messages)
GROUP BY ALL
