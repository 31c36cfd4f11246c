-- uses: served_scores, bought_products, silver_customers
-- Brute force, for small test tables only: every person against every product.
WITH persons AS (
    SELECT DISTINCT customer_unique_id FROM silver_customers WHERE customer_unique_id IS NOT NULL
), candidates AS (
    SELECT customer_unique_id, item_int, product_id, 'model' AS basis, prediction AS score
    FROM served_scores SEMI JOIN persons USING (customer_unique_id)
    UNION ALL
    SELECT customer_unique_id, item_int, product_id, 'popular', buyers
    FROM (FROM persons ANTI JOIN served_persons USING (customer_unique_id)),
         (SELECT item_int, product_id, count(customer_unique_id) AS buyers
          FROM served_products LEFT JOIN bought_products USING (product_id)
          GROUP BY ALL)
)
SELECT customer_unique_id, generate_subscripts(best, 1)::INTEGER AS rec_rank, unnest(best, recursive := true)
FROM (SELECT customer_unique_id,
             min_by({'product_id': product_id, 'basis': basis, 'score': score}, (-score, item_int), 5) AS best
      FROM candidates ANTI JOIN bought_products USING (customer_unique_id, product_id)
      GROUP BY ALL)
