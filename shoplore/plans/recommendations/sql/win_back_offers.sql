-- uses: vip_call_list, cross_sell_recommendations
SELECT customer_id, call_priority, customer_unique_id, rec_rank, product_id, basis
FROM vip_call_list LEFT JOIN (FROM cross_sell_recommendations WHERE rec_rank <= 3) USING (customer_unique_id)
