-- uses: order_lines, silver_customers, silver_products
SELECT grouping(week_start) = 0 AS by_week, grouping(customer_state) = 0 AS by_state,
       grouping(category) = 0 AS by_category, week_start, customer_state, category,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS buyers,
       coalesce(sum(price), 0) AS total_sales, total_sales / order_count AS avg_order_value
FROM (SELECT *, date_trunc('week', purchased_at)::DATE AS week_start, product_category_name AS category
      FROM order_lines LEFT JOIN silver_customers USING (customer_id) LEFT JOIN silver_products USING (product_id))
GROUP BY CUBE (week_start, customer_state, category)
HAVING count(*) > 0
