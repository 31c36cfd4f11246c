-- uses: customer_360
-- The Mann-Whitney rank sum, with the mean rank for equal values.
WITH ranked AS (
    SELECT feature, value, churn_risk_label AS label,
           rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM (SELECT churn_risk_label, COLUMNS(* EXCLUDE (customer_id, last_purchase_date, churn_risk_label))::DOUBLE
          FROM customer_360) UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (churn_risk_label)))
)
SELECT feature, count(value) FILTER (label = 1) AS positives, count(value) FILTER (label = 0) AS negatives,
       (sum(mean_rank) FILTER (label = 1 AND value IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature
