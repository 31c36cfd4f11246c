-- uses: interaction_matrix
SELECT * FROM interaction_matrix WHERE customer_unique_id IS NOT NULL AND product_id <> 'nan'
