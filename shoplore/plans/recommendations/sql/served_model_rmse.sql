-- uses: complete_pairs, served_persons, served_products
SELECT count(prediction) AS scored_pairs, count(*) FILTER (taste IS NULL) AS cold_person_pairs,
       count(taste) FILTER (traits IS NULL) AS cold_product_pairs, avg(prediction) AS mean_prediction,
       sqrt(avg((prediction - interaction_strength) ** 2)) AS rmse
FROM (SELECT *, list_inner_product(taste, traits) AS prediction
      FROM complete_pairs
      LEFT JOIN served_persons USING (customer_unique_id)
      LEFT JOIN served_products USING (product_id))
