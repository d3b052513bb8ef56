WITH held AS (
    SELECT customer_id, product_code, count(*) OVER (PARTITION BY product_code) AS holders,
           count(DISTINCT customer_id) OVER () AS everyone
    FROM (SELECT DISTINCT customer_id, product_code FROM ({{current_policies}}) WHERE active)
)
SELECT a.product_code AS product_a, b.product_code AS product_b,
       a.holders AS holders_a, b.holders AS holders_b, count(*) AS holders_both,
       count(*) * a.everyone / (a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b USING (customer_id)
WHERE a.product_code < b.product_code
GROUP BY product_a, product_b, holders_a, holders_b, a.everyone
