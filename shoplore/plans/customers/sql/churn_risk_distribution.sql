-- uses: customer_360
SELECT CASE WHEN recency_days <= 30 THEN '0-30' WHEN recency_days <= 90 THEN '31-90'
            WHEN recency_days <= 180 THEN '91-180' WHEN recency_days > 180 THEN '181+'
            ELSE 'unknown' END AS recency_band,
       CASE WHEN frequency = 1 THEN '1' WHEN frequency <= 5 THEN '2-5' ELSE '6+' END AS frequency_band,
       count(*) AS customer_count, count(*) / (SELECT count(*) FROM customer_360) AS customer_share,
       count(*) FILTER (churn_risk_label = 1) AS at_risk_count, coalesce(sum(total_monetary), 0) AS total_revenue
FROM customer_360
GROUP BY recency_band, frequency_band
