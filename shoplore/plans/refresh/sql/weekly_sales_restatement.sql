-- uses: silver_orders, order_updates_merge, silver_order_items
SELECT date_trunc('week', order_purchase_timestamp)::DATE AS week_start,
       count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
       coalesce(sum(price) FILTER (NOT is_after), 0) AS sales_before,
       coalesce(sum(price) FILTER (is_after), 0) AS sales_after
FROM (SELECT order_id, order_purchase_timestamp, false AS is_after FROM silver_orders
      UNION
      SELECT order_id, order_purchase_timestamp, true FROM order_updates_merge)
JOIN silver_order_items USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY week_start
