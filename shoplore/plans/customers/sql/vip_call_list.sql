-- uses: whale_detector, silver_customers
SELECT customer_id, row_number() OVER (ORDER BY total_monetary DESC, recency_days DESC, customer_id) AS call_priority,
       total_monetary, recency_days, customer_unique_id, customer_city, customer_state
FROM whale_detector LEFT JOIN silver_customers USING (customer_id)
