-- uses: person_lines
WITH buyers AS (
    SELECT list_sort(list(DISTINCT purchased_at::DATE)) AS days
    FROM person_lines
    WHERE purchased_at < '2018-08-20'
    GROUP BY customer_unique_id
)
SELECT wait_days, count(*) AS buyers, count(*) FILTER (days[2] - days[1] <= wait_days) AS returned,
       returned / count(*) AS return_share
FROM (SELECT days, unnest([30, 60, 90, 180, 365]) AS wait_days FROM buyers)
WHERE days[1] + wait_days <= (
    SELECT max(order_purchase_timestamp)::DATE FROM silver_orders WHERE order_purchase_timestamp < '2018-08-20'
)
GROUP BY wait_days
