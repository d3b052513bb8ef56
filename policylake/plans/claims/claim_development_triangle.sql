WITH submitted AS (
    SELECT claim_id, claim_type, date_trunc('quarter', event_timestamp)::DATE AS origin_quarter
    FROM ({{claim_submissions}})
    WHERE year(event_timestamp) BETWEEN 2022 AND 2024
),
cells AS (
    SELECT *, unnest(range(date_diff('quarter', origin_quarter, DATE '2025-01-01')))::INTEGER
                  AS development
    FROM (SELECT claim_type, origin_quarter, count(*) AS claims FROM submitted GROUP BY ALL)
),
payments AS (
    SELECT submitted.claim_type, origin_quarter, approved_amount,
           greatest(date_diff('quarter', origin_quarter, event_timestamp::DATE), 0) AS elapsed
    FROM raw_claim_events JOIN submitted USING (claim_id)
    WHERE event_type = 'CLAIM_PAID'
)
SELECT claim_type, origin_quarter, development, claims,
       sum(if(elapsed = development, approved_amount, 0))::BIGINT AS paid,
       sum(if(elapsed <= development, approved_amount, 0))::BIGINT AS cumulative_paid
FROM cells LEFT JOIN payments USING (claim_type, origin_quarter)
GROUP BY ALL
