SELECT (cut_off - INTERVAL 1 MONTH)::DATE AS report_month, product_type,
       count(*) AS policies, count(DISTINCT customer_id) AS customers,
       sum(coverage_amount)::BIGINT AS total_coverage,
       sum(annual_premium)::BIGINT AS total_annual_premium
FROM generate_series(TIMESTAMPTZ '2022-02-01', '2025-01-01', INTERVAL 1 MONTH) AS months(cut_off)
JOIN ({{policy_events_with_spans}}) ON event_timestamp < cut_off AND next_at >= cut_off
LEFT JOIN dim_product USING (product_code)
WHERE active
GROUP BY ALL
