WITH triangle AS ({{claim_development_triangle}}),
factors AS (
    SELECT claim_type, a.development,
           coalesce(sum(b.cumulative_paid) / nullif(sum(a.cumulative_paid), 0), 1) AS factor
    FROM triangle AS a JOIN triangle AS b USING (claim_type, origin_quarter)
    WHERE b.development = a.development + 1
    GROUP BY ALL
),
origins AS (
    SELECT claim_type, origin_quarter, max(development) AS age,
           arg_max(cumulative_paid, development) AS paid_to_date
    FROM triangle
    GROUP BY ALL
)
SELECT o.claim_type, origin_quarter, paid_to_date,
       paid_to_date * coalesce(product(factor), 1) AS ultimate, ultimate - paid_to_date AS reserve
FROM origins AS o LEFT JOIN factors AS f ON f.claim_type = o.claim_type AND f.development >= age
GROUP BY o.claim_type, origin_quarter, paid_to_date
