-- uses: order_lines, silver_orders
SELECT date_trunc('month', purchased_at)::DATE AS month_start, count(DISTINCT order_id) AS order_count,
       count(*) AS line_count, sum(price) AS total_sales, total_sales / order_count AS avg_order_value
FROM order_lines
WHERE purchased_at < (SELECT date_trunc('month', max(order_purchase_timestamp)) FROM silver_orders)
GROUP BY month_start
