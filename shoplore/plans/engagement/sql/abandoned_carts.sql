-- uses: silver_clickstream, person_lines
SELECT event_id, e.customer_unique_id, e.product_id, event_timestamp AS added_at, order_id,
       order_id IS NULL AS abandoned
FROM silver_clickstream e
LEFT JOIN person_lines l
    ON l.customer_unique_id = e.customer_unique_id AND l.product_id = e.product_id
    AND purchased_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 7 DAY
WHERE event_type = 'add_to_cart' AND e.customer_unique_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY purchased_at, order_id) = 1
