-- uses: person_lines
SELECT customer_unique_id, count(DISTINCT order_id) AS order_count, sum(price) AS lifetime_value,
       lifetime_value / order_count AS avg_order_value,
       min(purchased_at) AS first_purchase, max(purchased_at) AS last_purchase
FROM person_lines
GROUP BY customer_unique_id
