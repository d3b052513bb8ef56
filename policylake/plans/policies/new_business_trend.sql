WITH calendar AS (
    SELECT DISTINCT product_type,
           unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS report_date
    FROM dim_product
),
business AS (
    SELECT product_type, event_timestamp::DATE AS sold_on, count(*) AS sold,
           sum(annual_premium) AS worth
    FROM raw_policy_events JOIN dim_product USING (product_code)
    WHERE event_type = 'POLICY_ISSUED'
    GROUP BY ALL
)
SELECT product_type, report_date,
       sum(if(age = 0, sold, 0))::BIGINT AS new_policies,
       sum(if(age = 0, worth, 0))::BIGINT AS premium,
       sum(if(age BETWEEN 0 AND 27, worth, 0))::BIGINT AS premium_28d,
       sum(if(age >= 0 AND year(sold_on) = year(report_date), worth, 0))::BIGINT AS premium_ytd,
       premium_28d / nullif(sum(if(age BETWEEN 28 AND 55, worth, 0)), 0) AS growth_28d
FROM (SELECT *, report_date - sold_on AS age FROM calendar LEFT JOIN business USING (product_type))
GROUP BY product_type, report_date
