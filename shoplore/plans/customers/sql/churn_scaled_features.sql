-- uses: customer_360
SELECT customer_id,
       coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev_samp(frequency) OVER (), 0), 0) AS frequency_z,
       coalesce((total_monetary - avg(total_monetary) OVER ()) / nullif(stddev_samp(total_monetary) OVER (), 0), 0)
           AS total_monetary_z,
       coalesce((avg_basket_value - avg(avg_basket_value) OVER ())
                / nullif(stddev_samp(avg_basket_value) OVER (), 0), 0) AS avg_basket_value_z,
       coalesce((total_items_bought - avg(total_items_bought) OVER ())
                / nullif(stddev_samp(total_items_bought) OVER (), 0), 0) AS total_items_bought_z,
       churn_risk_label
FROM customer_360
WHERE total_monetary IS NOT NULL
