-- uses: customer_360, interaction_matrix
SELECT 'customer_360' AS table_name, count(*) AS row_count, count(*) FILTER (customer_id IS NULL) AS null_key_rows,
       coalesce(sum(total_items_bought), 0)::BIGINT AS control_total,
       count(*) FILTER (churn_risk_label = 1) AS flagged_rows
FROM customer_360
UNION ALL
SELECT 'interaction_matrix', count(*), count(*) FILTER (customer_unique_id IS NULL OR product_id IS NULL),
       coalesce(sum(interaction_strength), 0)::BIGINT, count(*) FILTER (interaction_strength = 0)
FROM interaction_matrix
