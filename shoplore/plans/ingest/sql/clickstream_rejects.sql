-- uses: typed_events
SELECT * EXCLUDE (is_kept), if(product_id = 'nan', 'nan_product', 'missing_product') AS reason
FROM typed_events
WHERE NOT is_kept
