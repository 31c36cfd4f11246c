-- uses: order_lines, silver_products
WITH lines AS (
    SELECT coalesce(product_category_name, 'unknown') AS category,
           date_trunc('week', purchased_at)::DATE AS week_start, order_id, price
    FROM order_lines LEFT JOIN silver_products USING (product_id)
    WHERE purchased_at < '2018-08-20'
)
SELECT category, week_start, count(order_id) AS units, coalesce(sum(price), 0) AS total_sales
FROM (SELECT category, unnest(generate_series(min(week_start), DATE '2018-08-13', INTERVAL 7 DAY))::DATE AS week_start
      FROM lines
      GROUP BY category)
LEFT JOIN lines USING (category, week_start)
GROUP BY ALL
