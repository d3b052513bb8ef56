SELECT event_id, claim_id, approved_amount, report_month, claim_type,
       count(*) OVER stratum AS stratum_size, stratum_size / ceil(stratum_size / 20) AS weight
FROM (SELECT *, date_trunc('month', event_timestamp)::DATE AS report_month FROM raw_claim_events)
WHERE event_type = 'CLAIM_PAID'
WINDOW stratum AS (PARTITION BY report_month, claim_type)
QUALIFY row_number() OVER (stratum ORDER BY sha256(event_id)) <= ceil(stratum_size / 20)
