WITH rated AS (
    SELECT *, if(claim_amount > 0,
                 TRY_CAST(printf('%.4f', approved_amount::DOUBLE / claim_amount) AS DECIMAL(6, 4)),
                 NULL) AS ratio
    FROM raw_claim_events
),
sums AS (
    SELECT date_trunc('month', event_timestamp) AS report_month, claim_type, count(*) AS n,
           count(*) FILTER (event_type = 'CLAIM_APPROVED') AS approved_claims,
           count(*) FILTER (event_type = 'CLAIM_REJECTED') AS rejected_claims,
           sum(approved_amount)::BIGINT AS total_paid_amount,
           sum(days_to_process) AS days,
           count(*) FILTER (ratio > 0) AS ratios,
           (10000 * sum(ratio) FILTER (ratio > 0))::BIGINT AS points,
           count(*) FILTER (ingested_at < '2024-10-01') AS earlier
    FROM rated
    GROUP BY ALL
)
SELECT report_month, claim_type, n AS total_claims, approved_claims, rejected_claims,
       ((20000 * approved_claims + n) // (2 * n) * 0.01)::DECIMAL(20, 2) AS approval_rate_pct,
       total_paid_amount,
       (sign(days) * ((20 * abs(days) + n) // (2 * n))::BIGINT * 0.1)::DECIMAL(12, 1)
           AS avg_process_days,
       ((2 * points + ratios) // nullif(2 * ratios, 0) * 0.0001)::DECIMAL(6, 4) AS avg_loss_ratio,
       CASE earlier WHEN n THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated' END AS refresh_action
FROM sums
