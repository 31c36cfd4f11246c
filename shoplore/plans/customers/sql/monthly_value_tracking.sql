-- uses: cohort_lines
SELECT *, total_sales / order_count AS avg_order_value,
       (sum(new_buyers) OVER (ORDER BY month_start))::BIGINT AS buyers_to_date,
       sum(total_sales) OVER (ORDER BY month_start) / buyers_to_date AS avg_lifetime_value
FROM (SELECT month_start, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS buyers,
             count(DISTINCT customer_unique_id) FILTER (month_start = cohort_month) AS new_buyers,
             coalesce(sum(price), 0) AS total_sales
      FROM cohort_lines
      GROUP BY month_start)
