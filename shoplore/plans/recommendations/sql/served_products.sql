SELECT item_int, product_id, features::DOUBLE[] AS traits
FROM served_item_factors
WHERE len(features) = 10 AND len(list_filter(features, lambda value: isfinite(value))) = 10
