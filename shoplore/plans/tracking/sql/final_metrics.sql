-- The last finite value of each metric of each run.
SELECT run_id, entry.metric_name, max_by(entry.metric_value, place) AS value
FROM (SELECT run_id, unnest(run_metrics) AS entry, generate_subscripts(run_metrics, 1) AS place FROM model_runs)
WHERE isfinite(entry.metric_value) AND entry.metric_name IN ('rmse', 'auc', 'r2')
GROUP BY ALL
