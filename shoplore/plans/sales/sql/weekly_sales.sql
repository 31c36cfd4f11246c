-- uses: order_lines
SELECT year(purchased_at)::INTEGER AS year, weekofyear(purchased_at)::INTEGER AS week_of_year,
       sum(price) AS total_sales, count(*) AS total_orders, min(purchased_at)::DATE AS week_start_date
FROM order_lines
WHERE purchased_at < '2018-08-20'
GROUP BY ALL
