-- uses: order_lines, silver_customers
SELECT * FROM order_lines JOIN silver_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL
