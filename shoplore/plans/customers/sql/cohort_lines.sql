-- uses: person_lines
SELECT *, date_trunc('month', purchased_at)::DATE AS month_start,
       min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month
FROM person_lines
WHERE purchased_at IS NOT NULL
