-- uses: silver_orders, silver_order_items
SELECT *, order_purchase_timestamp AS purchased_at FROM silver_orders JOIN silver_order_items USING (order_id)
