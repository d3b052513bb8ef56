SELECT source, if(source = 'policy', product_code, policy_number) AS missing_key,
       count(*) AS events, count(DISTINCT customer_id) AS customers,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM ({{all_events}})
WHERE if(source = 'policy',
         product_code NOT IN (SELECT product_code FROM dim_product),
         policy_number NOT IN (SELECT policy_number FROM raw_policy_events))
GROUP BY ALL
