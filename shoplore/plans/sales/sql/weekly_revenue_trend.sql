-- uses: order_lines
WITH lines AS (
    SELECT *, date_trunc('week', purchased_at)::DATE AS week_start FROM order_lines WHERE purchased_at < '2018-08-20'
), weeks AS (
    SELECT week_start, count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0) AS total_sales
    FROM (SELECT unnest(generate_series(min(week_start), DATE '2018-08-13', INTERVAL 7 DAY))::DATE AS week_start
          FROM lines)
    LEFT JOIN lines USING (week_start)
    GROUP BY ALL
)
SELECT week_start, isoyear(week_start)::INTEGER AS iso_year, weekofyear(week_start)::INTEGER AS iso_week,
       order_count, total_sales,
       total_sales / nullif(lag(total_sales) OVER (ORDER BY week_start), 0) AS sales_ratio,
       avg(total_sales) OVER (ORDER BY week_start ROWS 3 PRECEDING) AS avg_4_weeks
FROM weeks
