-- uses: served_recommendations, bought_products
SELECT customer_unique_id, count(*) AS bought_products, count(rec_rank) AS hits,
       hits / 10 AS precision_at_10, hits / count(*) AS recall_at_10,
       coalesce(sum(1 / log2(rec_rank + 1)), 0)
           / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(count(*), 10))]) AS ndcg_at_10
FROM bought_products LEFT JOIN served_recommendations USING (customer_unique_id, product_id)
WHERE product_id <> 'nan' AND customer_unique_id IN (SELECT customer_unique_id FROM served_recommendations)
GROUP BY customer_unique_id
