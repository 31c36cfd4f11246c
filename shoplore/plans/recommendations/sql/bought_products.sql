-- uses: person_lines
SELECT DISTINCT customer_unique_id, product_id FROM person_lines WHERE product_id IS NOT NULL
