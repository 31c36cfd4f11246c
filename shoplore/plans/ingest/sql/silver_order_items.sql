WITH typed AS (
    SELECT nullif(order_id, '') AS order_id,
           try_cast(regexp_extract(order_item_id, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS order_item_id,
           nullif(product_id, '') AS product_id,
           try_cast(regexp_extract(COLUMNS('^(price|freight_value)$'),
                                   '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS FLOAT)
    FROM raw_order_items
)
SELECT * REPLACE (if(isfinite(price), price, NULL) AS price,
                  if(isfinite(freight_value), freight_value, NULL) AS freight_value)
FROM typed
