WITH rejections AS (
    SELECT claim_type, claim_amount,
           translate(trim(coalesce(rejection_reason, ''), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS reason,
           EXISTS (SELECT 1 FROM raw_claim_events AS later
                   WHERE later.claim_id = r.claim_id AND later.event_type = 'CLAIM_APPROVED'
                     AND later.event_timestamp > r.event_timestamp) AS approved_later
    FROM raw_claim_events AS r
    WHERE event_type = 'CLAIM_REJECTED'
)
SELECT claim_type,
       CASE WHEN reason IN ('PRE_EXISTING_CONDITION', 'POLICY_LAPSED', 'FRAUD_SUSPECTED',
                            'INCOMPLETE_DOCS') THEN reason
            WHEN reason = '' THEN 'MISSING'
            ELSE 'OTHER' END AS reason_group,
       count(*) AS rejections, sum(claim_amount)::BIGINT AS rejected_amount,
       count(*) FILTER (approved_later) AS overturned,
       count(*) / sum(count(*)) OVER (PARTITION BY claim_type) AS share
FROM rejections
GROUP BY claim_type, reason_group
