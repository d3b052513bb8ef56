WITH tiers AS (
    SELECT year(cut_off) AS year, customer_id, sum(annual_premium) AS total_annual_premium,
           {{customer_tier}} AS tier
    FROM (VALUES (TIMESTAMPTZ '2024-01-01'), ('2025-01-01')) AS cut_offs(cut_off)
    JOIN ({{policy_events_with_spans}}) ON event_timestamp < cut_off AND next_at >= cut_off
    WHERE active
    GROUP BY cut_off, customer_id
)
SELECT coalesce(a.tier, 'NONE') AS from_tier, coalesce(b.tier, 'NONE') AS to_tier,
       count(*) AS customers,
       sum(coalesce(b.total_annual_premium, 0) - coalesce(a.total_annual_premium, 0))::BIGINT
           AS premium_change
FROM (FROM tiers WHERE year = 2024) AS a
FULL JOIN (FROM tiers WHERE year = 2025) AS b USING (customer_id)
GROUP BY ALL
