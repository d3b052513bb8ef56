SELECT 'v_daily_new_policies' AS view_name, count(*) AS row_count,
       sum(total_premium)::BIGINT AS headline_total
FROM ({{daily_new_policies}})
UNION ALL
SELECT 'v_policy_status_snapshot', count(*), sum(coverage_amount)::BIGINT
FROM ({{policy_status_snapshot}})
UNION ALL
SELECT 'v_monthly_claim_analysis', count(*), sum(total_paid_amount)::BIGINT
FROM ({{monthly_claim_analysis}})
UNION ALL
SELECT 'v_premium_collection_rate', count(*), sum(collected_amount)::BIGINT
FROM ({{premium_collection_rate}})
UNION ALL
SELECT 'v_customer_360', count(*), sum(total_annual_premium)::BIGINT
FROM ({{customer_360}})
