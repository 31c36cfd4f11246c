-- uses: silver_orders, silver_order_items, silver_customers, silver_clickstream, silver_products
SELECT 'orders_repeated' AS check_name, count(*) AS checked_rows, count(*) - count(DISTINCT [order_id]) AS failed_rows
FROM silver_orders
UNION ALL
SELECT 'items_repeated', count(*), count(*) - count(DISTINCT [order_id, order_item_id::VARCHAR])
FROM silver_order_items
UNION ALL
SELECT 'events_repeated', count(*), count(*) - count(DISTINCT [event_id]) FROM silver_clickstream
UNION ALL
SELECT 'orders_without_items', count(*),
       count(*) FILTER (NOT EXISTS (FROM silver_order_items i WHERE i.order_id = o.order_id))
FROM silver_orders o
UNION ALL
SELECT 'items_without_order', count(*),
       count(*) FILTER (NOT EXISTS (FROM silver_orders o WHERE o.order_id = i.order_id))
FROM silver_order_items i
UNION ALL
SELECT 'orders_without_customer', count(*),
       count(*) FILTER (NOT EXISTS (FROM silver_customers c WHERE c.customer_id = o.customer_id))
FROM silver_orders o
UNION ALL
SELECT 'customers_without_order', count(*),
       count(*) FILTER (NOT EXISTS (FROM silver_orders o WHERE o.customer_id = c.customer_id))
FROM silver_customers c
UNION ALL
SELECT 'items_unlisted_product', count(*),
       count(product_id) FILTER (NOT EXISTS (FROM silver_products p WHERE p.product_id = i.product_id))
FROM silver_order_items i
UNION ALL
SELECT 'events_unknown_person', count(*),
       count(customer_unique_id)
           FILTER (NOT EXISTS (FROM silver_customers c WHERE c.customer_unique_id = e.customer_unique_id))
FROM silver_clickstream e
