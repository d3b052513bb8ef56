WITH payments AS (
    SELECT claim_id, sum(approved_amount)::BIGINT AS paid, min(event_timestamp) AS first_paid_at
    FROM raw_claim_events
    WHERE event_type = 'CLAIM_PAID'
    GROUP BY ALL
),
decisions AS (
    SELECT claim_id, event_type, if(event_type = 'CLAIM_APPROVED', approved_amount, 0) AS granted,
           min(if(event_type = 'CLAIM_APPROVED', event_timestamp, NULL))
               OVER (PARTITION BY claim_id) AS first_approved_at
    FROM raw_claim_events
    WHERE event_type IN ('CLAIM_APPROVED', 'CLAIM_REJECTED')
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY event_timestamp DESC, event_id DESC) = 1
)
SELECT claim_id,
       CASE WHEN event_type IS NULL THEN 'never_decided'
            WHEN event_type = 'CLAIM_REJECTED' THEN 'rejected'
            WHEN paid > granted THEN 'overpaid'
            WHEN first_paid_at < first_approved_at THEN 'paid_before_approval' END AS finding,
       coalesce(granted, 0) AS approved, paid, greatest(paid - approved, 0) AS unbacked,
       first_paid_at
FROM payments
LEFT JOIN decisions USING (claim_id)
WHERE finding IS NOT NULL
