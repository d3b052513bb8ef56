SELECT day::DATE AS report_date, s.claim_type, count(*) AS open_claims,
       sum(s.claim_amount)::BIGINT AS open_amount,
       count(*) FILTER (day::DATE - s.event_timestamp::DATE > 30) AS over_30_days
FROM ({{claim_submissions}}) AS s
LEFT JOIN ({{claim_decisions}}) AS d USING (claim_id)
JOIN range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS days(day)
    ON day::DATE >= s.event_timestamp::DATE
   AND day::DATE < coalesce(d.event_timestamp::DATE, DATE 'infinity')
GROUP BY ALL
