-- uses: served_scores
SELECT customer_unique_id, generate_subscripts(best, 1)::INTEGER AS rec_rank, unnest(best, recursive := true)
FROM (SELECT customer_unique_id, min_by({'product_id': product_id, 'prediction': prediction},
                                        (-prediction, item_int), 10) AS best
      FROM served_scores
      GROUP BY ALL)
