-- uses: silver_clickstream, bought_products
WITH steps AS (
    SELECT customer_unique_id, product_id, event_type
    FROM silver_clickstream
    WHERE event_type IN ('product_view', 'add_to_cart') AND customer_unique_id IS NOT NULL
    UNION
    SELECT customer_unique_id, product_id, 'purchase' FROM bought_products WHERE product_id <> 'nan'
), audiences AS (
    SELECT product_id, coalesce(list(customer_unique_id) FILTER (event_type = 'product_view'), []) AS viewed,
           coalesce(list(customer_unique_id) FILTER (event_type = 'add_to_cart'), []) AS carted,
           coalesce(list(customer_unique_id) FILTER (event_type = 'purchase'), []) AS bought
    FROM steps
    GROUP BY product_id
)
SELECT product_id, len(viewed) AS viewers, len(carted) AS cart_adders, len(bought) AS buyers,
       len(list_intersect(viewed, carted)) / nullif(viewers, 0) AS view_to_cart,
       len(list_intersect(carted, bought)) / nullif(cart_adders, 0) AS cart_to_purchase
FROM audiences
