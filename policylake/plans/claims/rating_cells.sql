WITH spells AS (
    SELECT i.policy_number, product_type, i.channel, i.event_timestamp AS issued_at,
           least(min(e.event_timestamp), TIMESTAMPTZ '2025-01-01') AS ended_at
    FROM ({{policy_issues}}) AS i
    JOIN dim_product USING (product_code)
    LEFT JOIN ({{policy_events_with_spans}}) AS e
        ON e.policy_number = i.policy_number AND NOT active
       AND e.event_timestamp >= i.event_timestamp
    WHERE year(i.event_timestamp) BETWEEN 2022 AND 2024 AND i.channel IS NOT NULL
    GROUP BY ALL
)
SELECT product_type, channel,
       sum(epoch_us(ended_at) - epoch_us(issued_at)) / (365 * 86400e6) AS exposure_years,
       sum((SELECT count(*) FROM raw_claim_events AS c
            WHERE c.policy_number = spells.policy_number AND event_type = 'CLAIM_SUBMITTED'
              AND event_timestamp >= issued_at AND event_timestamp < ended_at))::BIGINT AS claims
FROM spells
GROUP BY product_type, channel
HAVING exposure_years > 0
