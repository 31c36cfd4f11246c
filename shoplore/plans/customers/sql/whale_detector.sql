-- uses: customer_360
SELECT customer_id, total_monetary, frequency, recency_days,
       quantile_cont(total_monetary, 0.9) OVER () AS spend_threshold
FROM customer_360
WHERE customer_id IS NOT NULL
QUALIFY total_monetary >= spend_threshold AND churn_risk_label = 1
