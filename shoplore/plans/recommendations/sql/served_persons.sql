SELECT user_int, customer_unique_id, features::DOUBLE[] AS taste
FROM served_user_factors
WHERE len(features) = 10 AND len(list_filter(features, lambda value: isfinite(value))) = 10
