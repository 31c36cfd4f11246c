-- uses: silver_order_items
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM silver_order_items
          WHERE order_id IS NOT NULL AND product_id <> 'nan')
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS pair_orders, count(*) / a.orders AS confidence,
       count(*) / a.orders * (SELECT count(DISTINCT order_id) FROM baskets) / b.orders AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
