WITH {{message_verdicts}},
delivered AS (
    SELECT topic, f['customer_id'] AS customer_id, msg_key, msg_partition, unnest(range(deliveries))
    FROM verdicts
    WHERE stage IS NULL
)
SELECT topic, customer_id, count(*) AS deliveries,
       count(*) FILTER (msg_key IS NULL) AS unkeyed,
       count(*) FILTER (msg_key != encode(customer_id)) AS miskeyed,
       count(DISTINCT msg_partition) AS partitions
FROM delivered
GROUP BY topic, customer_id
HAVING unkeyed + miskeyed + partitions > 1
