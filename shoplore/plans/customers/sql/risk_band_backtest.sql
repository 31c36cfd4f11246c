-- uses: churn_snapshots
SELECT snapshot_date,
       CASE WHEN recency_days <= 30 THEN '0-30' WHEN recency_days <= 90 THEN '31-90'
            WHEN recency_days <= 180 THEN '91-180' ELSE '181+' END AS recency_band,
       CASE WHEN frequency = 1 THEN '1' WHEN frequency <= 5 THEN '2-5' ELSE '6+' END AS frequency_band,
       count(*) AS persons, avg(churned) AS churn_rate, avg(future_spend) AS avg_future_spend
FROM churn_snapshots
GROUP BY ALL
