WITH entries AS (
    SELECT run_id, 'param' AS entry_kind, entry.param_name AS entry_name, entry.param_value, NULL AS metric_value
    FROM (SELECT run_id, unnest(run_params) AS entry FROM model_runs)
    WHERE entry IS NOT NULL
    UNION ALL
    SELECT run_id, 'metric', entry.metric_name, NULL, if(isfinite(entry.metric_value), entry.metric_value, NULL)
    FROM (SELECT run_id, unnest(run_metrics) AS entry FROM model_runs)
    WHERE entry IS NOT NULL
)
SELECT run_id, experiment, run_status, start_time, entry_kind, entry_name, param_value, metric_value
FROM model_runs LEFT JOIN entries USING (run_id)
