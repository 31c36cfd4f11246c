-- uses: person_lines
WITH dated AS (
    SELECT *, unnest(['2017-07-01', '2017-10-01', '2018-01-01', '2018-04-01']::DATE[]) AS snapshot_date
    FROM person_lines
), past AS (
    SELECT snapshot_date, customer_unique_id, count(DISTINCT order_id) AS frequency,
           coalesce(sum(price), 0) AS total_monetary,
           (snapshot_date - max(purchased_at)::DATE)::INTEGER AS recency_days
    FROM dated
    WHERE purchased_at < snapshot_date
    GROUP BY snapshot_date, customer_unique_id
), future AS (
    SELECT snapshot_date, customer_unique_id, sum(price) AS spend, count(*) AS lines
    FROM dated
    WHERE purchased_at >= snapshot_date AND purchased_at < snapshot_date + 90
    GROUP BY ALL
)
SELECT past.*, coalesce(spend, 0) AS future_spend, if(lines IS NULL, 1, 0) AS churned
FROM past LEFT JOIN future USING (snapshot_date, customer_unique_id)
