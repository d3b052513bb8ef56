SELECT * FROM dim_product
UNION ALL
SELECT product_code, product_name, product_type, coalesce(is_active, true)
FROM product_feed ANTI JOIN dim_product USING (product_code)
QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY product_code)
