WITH listed(source, event_types) AS (VALUES
    ('policy', ['POLICY_ISSUED', 'POLICY_RENEWED', 'POLICY_LAPSED', 'POLICY_SURRENDERED',
                'POLICY_CANCELLED']),
    ('claim', ['CLAIM_SUBMITTED', 'CLAIM_REVIEWING', 'CLAIM_APPROVED', 'CLAIM_REJECTED',
               'CLAIM_PAID']),
    ('premium', ['PREMIUM_DUE', 'PREMIUM_PAID', 'PREMIUM_OVERDUE', 'PREMIUM_GRACE_PERIOD',
                 'LAPSE_WARNING'])
),
facts AS (
    SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (id, event_id, ingested_at)))) AS fact
    FROM ({{all_events}})
),
tested AS (
    SELECT source, event_id,
           NOT list_contains(event_types, event_type) AS unlisted_event_type,
           event_timestamp < '2000-01-01' AS time_before_2000,
           event_timestamp > ingested_at AS time_after_ingestion,
           event_id > min(event_id) OVER (PARTITION BY fact) AS repeated_fact,
           policy_end_date < policy_start_date AS end_before_start,
           approved_amount > claim_amount AS approved_over_claimed,
           days_to_process < 0 AS negative_days
    FROM facts JOIN listed USING (source)
)
SELECT source, event_id, finding
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (source, event_id)) INTO NAME finding VALUE applies)
WHERE applies
