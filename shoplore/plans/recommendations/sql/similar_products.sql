-- uses: complete_pairs
-- Brute force, for small test tables only: every two products of every person.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM complete_pairs WHERE interaction_strength > 0
), pairs AS (
    SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS shared_persons,
           count(*) / sqrt(a.size * b.size) AS similarity
    FROM audiences a JOIN audiences b ON a.customer_unique_id = b.customer_unique_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.size, b.size
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, similar_product_id))::INTEGER
           AS sim_rank,
       similar_product_id, shared_persons, similarity
FROM pairs
QUALIFY sim_rank <= 10
