-- uses: silver_clickstream
WITH viewed AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'product_view') OVER (PARTITION BY session_id) AS viewed_at
    FROM silver_clickstream
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
), carted AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'add_to_cart' AND event_timestamp >= viewed_at)
                  OVER (PARTITION BY session_id) AS carted_at
    FROM viewed
), first_events AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'checkout_start' AND event_timestamp >= carted_at)
                  OVER (PARTITION BY session_id) AS checked_out_at
    FROM carted
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) = 1
)
SELECT device, location_state, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
       count(checked_out_at) AS checked_out
FROM first_events
GROUP BY ALL
