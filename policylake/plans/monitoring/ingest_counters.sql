WITH {{message_verdicts}}
SELECT topic, msg_partition,
       sum(if(stage IS NULL, deliveries, 0))::BIGINT AS processed,
       sum(if(stage IS NULL, 0, deliveries))::BIGINT AS errors,
       sum(deliveries - 1)::BIGINT AS redelivered,
       max(msg_offset) + 1 AS next_offset
FROM verdicts
GROUP BY ALL
