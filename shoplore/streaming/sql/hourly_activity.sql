-- uses: unique_events
SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type, count(*) AS event_count,
       count(DISTINCT customer_unique_id) AS visitors,
       sum(CASE event_type WHEN 'product_view' THEN 1 WHEN 'add_to_cart' THEN 3 ELSE 0 END)::BIGINT AS total_score
FROM unique_events
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
