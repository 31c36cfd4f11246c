-- uses: customer_360
SELECT *, concat(recency_score, frequency_score, monetary_score) AS rfm_code
FROM (SELECT customer_id,
             (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
             (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
             (1 + 5 * (rank() OVER (ORDER BY total_monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
      FROM customer_360
      WHERE customer_id IS NOT NULL AND total_monetary IS NOT NULL AND recency_days IS NOT NULL)
