SELECT date_trunc('month', event_timestamp) AS report_month,
       count(*) FILTER (event_type = 'PREMIUM_DUE') AS total_due,
       count(*) FILTER (event_type = 'PREMIUM_PAID') AS total_paid,
       ((20000 * total_paid + total_due) // nullif(2 * total_due, 0) * 0.01)::DECIMAL(20, 2)
           AS collection_rate_pct,
       count(*) FILTER (event_type = 'PREMIUM_OVERDUE') AS overdue_count,
       count(*) FILTER (days_overdue >= 30) AS lapse_risk_count,
       sum(amount) FILTER (event_type = 'PREMIUM_PAID')::BIGINT AS collected_amount
FROM raw_premium_events
GROUP BY report_month
