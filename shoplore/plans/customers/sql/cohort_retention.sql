-- uses: cohort_lines
SELECT cohort_month, datediff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_unique_id) AS active_buyers, active_buyers / cohort_size AS retention,
       coalesce(sum(price), 0) AS total_sales
FROM cohort_lines
JOIN (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM cohort_lines GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
