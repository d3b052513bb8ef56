SELECT date_trunc('day', event_timestamp) AS report_date, product_code, product_type, channel,
       count(*) AS new_policies,
       sum(coverage_amount)::BIGINT AS total_coverage,
       sum(annual_premium)::BIGINT AS total_premium,
       (sign(total_premium) * ((2 * abs(sum(annual_premium)) + count(*)) // (2 * count(*))))
           ::DECIMAL(20, 0) AS avg_premium
FROM raw_policy_events JOIN dim_product USING (product_code)
WHERE event_type = 'POLICY_ISSUED'
GROUP BY report_date, product_code, product_type, channel
