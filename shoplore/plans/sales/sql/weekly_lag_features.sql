-- uses: weekly_revenue_trend
SELECT week_start, weekofyear(week_start)::INTEGER AS week_of_year, total_sales,
       lag(total_sales, 4) OVER weeks AS sales_lag_4, lag(total_sales, 5) OVER weeks AS sales_lag_5,
       lag(total_sales, 6) OVER weeks AS sales_lag_6, lag(total_sales, 7) OVER weeks AS sales_lag_7,
       CASE WHEN week_start < '2018-06-01' THEN 'train' WHEN total_sales IS NULL THEN 'future' ELSE 'test' END AS split
FROM (SELECT week_start, total_sales FROM weekly_revenue_trend
      UNION ALL
      SELECT unnest(['2018-08-20', '2018-08-27', '2018-09-03', '2018-09-10']::DATE[]), NULL)
WINDOW weeks AS (ORDER BY week_start)
QUALIFY sales_lag_7 IS NOT NULL
