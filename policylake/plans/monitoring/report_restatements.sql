WITH entries(total, amount, event_timestamp, ingested_at) AS (
    SELECT 'issued_premium', annual_premium, event_timestamp, ingested_at
    FROM raw_policy_events WHERE event_type = 'POLICY_ISSUED'
    UNION ALL
    SELECT 'claims_paid', approved_amount, event_timestamp, ingested_at
    FROM raw_claim_events WHERE event_type = 'CLAIM_PAID'
    UNION ALL
    SELECT 'collected_amount', amount, event_timestamp, ingested_at
    FROM raw_premium_events WHERE event_type = 'PREMIUM_PAID'
),
dated AS (
    SELECT *, date_trunc('month', event_timestamp)::DATE AS report_month,
           ingested_at::DATE - last_day(report_month) > 5 AS late
    FROM entries
)
SELECT report_month, total,
       coalesce(sum(amount) FILTER (NOT late), 0)::BIGINT AS amount_at_close,
       sum(amount)::BIGINT AS amount_now, count(*) FILTER (late) AS late_events,
       max(ingested_at) AS last_changed_at,
       (amount_now - amount_at_close) / nullif(amount_at_close, 0) AS change_ratio
FROM dated
GROUP BY report_month, total
HAVING late_events > 0
