-- uses: complete_pairs, customer_360, weekly_sales
SELECT 'interactions_all' AS stage, count(*) AS row_count FROM interaction_matrix
UNION ALL SELECT 'interactions_clean', count(*) FROM complete_pairs
UNION ALL SELECT 'interactions_positive', count(*) FROM complete_pairs WHERE interaction_strength > 0
UNION ALL SELECT 'persons', count(DISTINCT customer_unique_id) FROM complete_pairs
UNION ALL SELECT 'products', count(DISTINCT product_id) FROM complete_pairs
UNION ALL SELECT 'customers_all', count(*) FROM customer_360
UNION ALL SELECT 'customers_usable', count(total_monetary) FROM customer_360
UNION ALL SELECT 'weeks_train', count(total_sales) FROM weekly_sales WHERE week_start_date < '2018-06-01'
UNION ALL SELECT 'weeks_test', count(total_sales) FROM weekly_sales WHERE week_start_date >= '2018-06-01'
