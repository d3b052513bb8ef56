SELECT customer_id,
       count(*) FILTER (source = 'claim' AND event_type = 'CLAIM_SUBMITTED') AS claim_count,
       count(*) FILTER (days_overdue >= 30) AS lapse_risk_count
FROM ({{all_events}})
WHERE source != 'policy'
GROUP BY customer_id
