-- uses: silver_orders, silver_customers
SELECT date_trunc('month', purchased_at)::DATE AS month_start, customer_state, count(*) AS order_count,
       count(order_delivered_customer_date) AS delivered_count,
       count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) AS late_count,
       avg(date_diff('second', purchased_at, order_approved_at)) / 86400 AS days_to_approval,
       avg(date_diff('second', purchased_at, order_delivered_carrier_date)) / 86400 AS days_to_carrier,
       avg(date_diff('second', purchased_at, order_delivered_customer_date)) / 86400 AS days_to_delivery
FROM (SELECT DISTINCT *, order_purchase_timestamp AS purchased_at FROM silver_orders)
LEFT JOIN silver_customers USING (customer_id)
WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY ALL
