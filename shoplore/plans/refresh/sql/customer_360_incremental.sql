-- uses: order_updates_merge, silver_order_items
SELECT customer_id, count(DISTINCT order_id) AS frequency, sum(price) AS total_monetary,
       avg(price) AS avg_basket_value, max(order_purchase_timestamp) AS last_purchase_date,
       count(product_id) AS total_items_bought,
       (max(today) - last_purchase_date::DATE)::INTEGER AS recency_days,
       if(recency_days > 90, 1, 0) AS churn_risk_label
FROM (SELECT *, max(order_purchase_timestamp::DATE) OVER () AS today FROM order_updates_merge)
JOIN silver_order_items USING (order_id)
GROUP BY customer_id
