-- uses: order_lines, silver_orders
SELECT customer_id, count(DISTINCT order_id) AS frequency, sum(price) AS total_monetary,
       avg(price) AS avg_basket_value, max(purchased_at) AS last_purchase_date,
       count(product_id) AS total_items_bought,
       (max(today) - last_purchase_date::DATE)::INTEGER AS recency_days,
       if(recency_days > 90, 1, 0) AS churn_risk_label
FROM (SELECT *, (SELECT max(order_purchase_timestamp)::DATE FROM silver_orders) AS today FROM order_lines)
GROUP BY customer_id
