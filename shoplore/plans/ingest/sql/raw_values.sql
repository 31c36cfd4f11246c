-- Every field of the five sources, with the id of its row.
SELECT 'orders' AS source_name, *
FROM (SELECT order_id AS id, * FROM raw_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id)))
UNION ALL
SELECT 'items', *
FROM (SELECT order_id AS id, * FROM raw_order_items) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id)))
UNION ALL
SELECT 'customers', *
FROM (SELECT customer_id AS id, * FROM raw_customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id)))
UNION ALL
SELECT 'clickstream', *
FROM (SELECT event_id AS id, * FROM raw_clickstream) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id)))
UNION ALL
SELECT 'products', *
FROM (SELECT product_id AS id, * FROM raw_products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (id)))
