-- uses: silver_clickstream, order_lines, silver_customers
SELECT customer_unique_id, product_id, event_type,
       CASE event_type WHEN 'product_view' THEN 1 WHEN 'add_to_cart' THEN 3 ELSE 0 END AS score,
       event_timestamp AS occurred_at, session_id, NULL::VARCHAR AS order_id
FROM silver_clickstream
UNION ALL
SELECT customer_unique_id, product_id, 'purchase', 5, purchased_at, NULL, order_id
FROM order_lines JOIN silver_customers USING (customer_id)
