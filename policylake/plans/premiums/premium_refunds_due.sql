WITH terms AS (
    SELECT policy_number, event_timestamp::DATE AS term_start, annual_premium AS term_premium
    FROM raw_policy_events
    WHERE event_type IN ('POLICY_ISSUED', 'POLICY_RENEWED')
    QUALIFY row_number() OVER (
        PARTITION BY policy_number ORDER BY event_timestamp DESC, event_id DESC) = 1
), ended AS (
    SELECT policy_number, customer_id, event_type AS end_status, term_start,
           event_timestamp::DATE AS ended_on,
           term_premium::HUGEINT * (ended_on - term_start) AS premium_days
    FROM ({{current_policies}}) JOIN terms USING (policy_number)
    WHERE event_type IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
), balances AS (
    SELECT ended.* EXCLUDE (premium_days), sum(amount)::BIGINT AS paid,
           (sign(premium_days) * ((2 * abs(premium_days) + 365) // 730))::BIGINT AS earned
    FROM ended JOIN raw_premium_events USING (policy_number)
    WHERE event_type = 'PREMIUM_PAID' AND due_date >= term_start
    GROUP BY ALL
)
SELECT *, paid - earned AS refund_due FROM balances WHERE paid > earned
