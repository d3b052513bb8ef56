WITH {{message_verdicts}},
windows AS (
    SELECT topic, time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(hours_back) AS window_start,
           sum(deliveries)::BIGINT AS deliveries,
           sum(if(stage IS NULL, 0, deliveries))::BIGINT AS errors
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM verdicts)
    SEMI JOIN known_topics USING (topic)
    GROUP BY ALL
)
SELECT *, errors / deliveries AS error_rate, errors >= 3 AND 5 * errors >= deliveries AS alert
FROM windows
