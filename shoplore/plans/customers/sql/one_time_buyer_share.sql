-- uses: customer_360, person_360
SELECT 'customer' AS identity_level, count(*) AS buyers, count(*) FILTER (frequency = 1) AS one_time_buyers,
       avg((frequency = 1)::INTEGER) AS one_time_share
FROM customer_360
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'person', count(*), count(*) FILTER (frequency = 1), avg((frequency = 1)::INTEGER) FROM person_360
