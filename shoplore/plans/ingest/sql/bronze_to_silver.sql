-- uses: silver_orders, silver_order_items, silver_customers, silver_clickstream
SELECT table_name, partition_value, count(*) AS row_count, count(*) FILTER (is_null) AS null_count
FROM (SELECT 'orders', order_status, order_purchase_timestamp IS NULL FROM silver_orders
      UNION ALL SELECT 'order_items', NULL, price IS NULL FROM silver_order_items
      UNION ALL SELECT 'customers', NULL, customer_unique_id IS NULL FROM silver_customers
      UNION ALL SELECT 'clickstream', event_type, event_timestamp IS NULL FROM silver_clickstream
     ) AS stored_rows(table_name, partition_value, is_null)
GROUP BY ALL
