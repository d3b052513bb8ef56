WITH holdings AS (
    SELECT product_type, sum(coverage_amount) AS cover,
           row_number() OVER (PARTITION BY product_type ORDER BY cover DESC) AS place,
           count(*) OVER (PARTITION BY product_type) AS holders,
           sum(cover) OVER (PARTITION BY product_type) AS all_cover
    FROM ({{current_policies}})
    JOIN dim_product USING (product_code)
    WHERE active
    GROUP BY product_type, customer_id
)
SELECT product_type, top_pct, count(*) AS customers, min(cover)::BIGINT AS smallest_cover,
       sum(cover)::BIGINT AS total_cover, sum(cover) / nullif(max(all_cover), 0) AS share
FROM holdings
JOIN (VALUES (1), (5), (20)) AS tops(top_pct) ON (place - 1) * 100 < holders * top_pct
GROUP BY product_type, top_pct
