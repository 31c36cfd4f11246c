SELECT nullif(product_id, '') AS product_id,
       nullif(product_category_name, '') AS product_category_name,
       try_cast(regexp_extract(product_weight_g, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS product_weight_g,
       nullif(product_description, '') AS product_description
FROM raw_products
