-- uses: abandoned_carts, unique_events, silver_orders, silver_customers
SELECT event_id, added_at,
       (SELECT count(*) FROM unique_events e
        WHERE e.customer_unique_id = a.customer_unique_id AND event_timestamp < added_at) AS prior_events,
       (SELECT count(*) FROM unique_events e
        WHERE e.customer_unique_id = a.customer_unique_id AND e.product_id = a.product_id
          AND event_timestamp < added_at) AS prior_product_events,
       (SELECT count(DISTINCT o.order_id) FROM silver_orders o JOIN silver_customers c USING (customer_id)
        WHERE c.customer_unique_id = a.customer_unique_id AND order_purchase_timestamp < added_at) AS prior_orders,
       abandoned
FROM abandoned_carts a
