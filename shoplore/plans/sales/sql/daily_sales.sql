-- uses: order_lines
SELECT purchased_at::DATE AS sale_date, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(price) AS total_sales, sum(freight_value) AS total_freight
FROM order_lines
WHERE purchased_at IS NOT NULL
GROUP BY ALL
