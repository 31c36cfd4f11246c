-- uses: interaction_log
SELECT customer_unique_id, product_id, sum(score)::BIGINT AS interaction_strength FROM interaction_log GROUP BY ALL
