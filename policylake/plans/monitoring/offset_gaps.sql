SELECT topic, msg_partition, lag(msg_offset) OVER in_order + 1 AS gap_start,
       msg_offset - 1 AS gap_end, msg_offset - gap_start AS missing_offsets,
       lag(sent_at) OVER in_order AS sent_before, sent_at AS sent_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
