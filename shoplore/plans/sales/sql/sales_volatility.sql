-- uses: daily_sales
WITH periods AS (
    SELECT span_days, DATE '2018-08-20' - (span_days * unnest(range(1, known_days // span_days + 1)))::INTEGER AS start
    FROM (SELECT DATE '2018-08-20' - min(sale_date) AS known_days, unnest([1, 7, 28]) AS span_days
          FROM daily_sales WHERE sale_date >= DATE '2018-08-20' - 364)
), moves AS (
    SELECT span_days, coalesce(sum(total_sales), 0) AS sales,
           sales - lag(sales) OVER (PARTITION BY span_days ORDER BY start) AS move
    FROM periods LEFT JOIN daily_sales ON sale_date >= start AND sale_date < start + span_days
    GROUP BY span_days, start
)
SELECT span_days, count(*) AS periods, avg(sales) AS mean_sales,
       avg(abs(move)) / nullif(avg(sales), 0) AS relative_change
FROM moves
GROUP BY span_days
