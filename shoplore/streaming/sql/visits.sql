-- uses: unique_events
WITH marked AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY customer_unique_id ORDER BY event_timestamp)
                                + INTERVAL 30 MINUTE AS after_gap
    FROM unique_events
    WHERE customer_unique_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_unique_id ORDER BY event_timestamp) AS visit
    FROM marked
)
SELECT customer_unique_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
       count(*) AS event_count,
       coalesce(max(event_timestamp) FILTER (event_type = 'add_to_cart')
                > coalesce(max(event_timestamp) FILTER (event_type = 'checkout_start'), '-infinity'),
                false) AS cart_left
FROM numbered
GROUP BY customer_unique_id, visit
