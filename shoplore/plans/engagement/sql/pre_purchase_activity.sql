-- uses: silver_orders, silver_customers, unique_events
SELECT order_id, c.customer_unique_id, count(event_id) AS event_count,
       count(*) FILTER (event_type = 'product_view') AS product_views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       first(device ORDER BY event_timestamp DESC, event_id) AS last_device
FROM (SELECT DISTINCT * FROM silver_orders)
JOIN silver_customers c USING (customer_id)
LEFT JOIN unique_events e
    ON e.customer_unique_id = c.customer_unique_id
    AND event_timestamp BETWEEN order_purchase_timestamp - INTERVAL 60 MINUTE AND order_purchase_timestamp
WHERE order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
GROUP BY ALL
