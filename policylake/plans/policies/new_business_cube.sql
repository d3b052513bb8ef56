SELECT coalesce(nullif(concat_ws(',',
           if(grouping(report_month) = 0, 'report_month', NULL),
           if(grouping(product_type) = 0, 'product_type', NULL),
           if(grouping(channel) = 0, 'channel', NULL)), ''), 'total') AS grouped_by,
       report_month, product_type, channel,
       count(*) AS new_policies, count(DISTINCT customer_id) AS customers,
       sum(coverage_amount)::BIGINT AS total_coverage, sum(annual_premium)::BIGINT AS total_premium
FROM (SELECT *, date_trunc('month', event_timestamp)::DATE AS report_month FROM raw_policy_events)
JOIN dim_product USING (product_code)
WHERE event_type = 'POLICY_ISSUED'
GROUP BY CUBE (report_month, product_type, channel)
HAVING count(*) > 0
