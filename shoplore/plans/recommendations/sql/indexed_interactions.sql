-- uses: complete_pairs
SELECT customer_unique_id, product_id, interaction_strength, user_int, item_int
FROM complete_pairs
JOIN (SELECT customer_unique_id, row_number() OVER (ORDER BY count(*) DESC, customer_unique_id) - 1 AS user_int
      FROM complete_pairs GROUP BY customer_unique_id) USING (customer_unique_id)
JOIN (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS item_int
      FROM complete_pairs GROUP BY product_id) USING (product_id)
