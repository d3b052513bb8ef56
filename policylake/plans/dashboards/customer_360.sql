SELECT customer_id, count(*) AS total_policies,
       sum(coverage_amount)::BIGINT AS total_coverage,
       sum(annual_premium)::BIGINT AS total_annual_premium,
       min(event_timestamp) AS first_policy_date, max(event_timestamp) AS latest_policy_date,
       coalesce(max(counts.claim_count), 0) AS claim_count,
       coalesce(max(counts.lapse_risk_count), 0) AS lapse_risk_count,
       {{customer_tier}} AS customer_tier
FROM ({{current_policies}})
LEFT JOIN ({{customer_claim_lapse_counts}}) AS counts USING (customer_id)
WHERE active
GROUP BY customer_id
