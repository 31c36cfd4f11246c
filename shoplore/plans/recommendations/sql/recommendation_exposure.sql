-- uses: served_recommendations, bought_products
WITH counts AS (
    SELECT product_id,
           (SELECT count(*) FROM served_recommendations WHERE product_id = served.product_id) AS lists,
           (SELECT count(*) FROM served_recommendations WHERE product_id = served.product_id AND rec_rank = 1)
               AS first_places,
           (SELECT count(*) FROM bought_products WHERE product_id = served.product_id) AS buyers
    FROM served_products AS served
)
SELECT *, lists / nullif(sum(lists) OVER (), 0) AS list_share, buyers / nullif(sum(buyers) OVER (), 0) AS buyer_share
FROM counts
