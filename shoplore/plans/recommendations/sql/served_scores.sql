-- uses: served_persons, served_products
-- Brute force, for small test tables only: every person against every product.
SELECT user_int, customer_unique_id, item_int, product_id, list_inner_product(taste, traits) AS prediction
FROM served_persons, served_products
