WITH earned AS (
    SELECT date_trunc('month', day)::DATE AS report_month, product_type,
           count(*) AS policy_days, sum(annual_premium) AS premium_days
    FROM generate_series(TIMESTAMPTZ '2022-01-01', TIMESTAMPTZ '2024-12-31', INTERVAL 1 DAY) AS d(day)
    JOIN ({{policy_events_with_spans}})
      ON event_timestamp < day + INTERVAL 1 DAY AND next_at >= day + INTERVAL 1 DAY
    LEFT JOIN dim_product USING (product_code)
    WHERE active
    GROUP BY ALL
)
SELECT report_month, product_type, policy_days,
       ((sign(premium_days) * ((200 * abs(premium_days) + 365) // 730))::DECIMAL(22, 0) * 0.01)
           ::DECIMAL(20, 2) AS earned_premium
FROM earned
