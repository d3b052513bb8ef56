SELECT year(e.event_timestamp)::INTEGER AS report_year, p.product_code,
       coalesce(sum(amount), 0)::BIGINT AS premiums_collected,
       coalesce(sum(approved_amount), 0)::BIGINT AS claims_paid,
       claims_paid / nullif(premiums_collected, 0) AS paid_loss_ratio
FROM ({{all_events}}) AS e LEFT JOIN ({{current_policies}}) AS p USING (policy_number)
WHERE (source, e.event_type) IN (('premium', 'PREMIUM_PAID'), ('claim', 'CLAIM_PAID'))
GROUP BY report_year, p.product_code
