-- uses: final_metrics
SELECT experiment, metric_name, count(*) OVER (PARTITION BY experiment, metric_name) AS scored_runs,
       run_id AS best_run_id, value AS best_value,
       (SELECT first(o.run_id ORDER BY o.start_time DESC, o.run_id) FROM model_runs o WHERE o.experiment = r.experiment)
           AS latest_run_id,
       EXISTS (FROM model_registry m WHERE m.run_id = r.run_id) AS best_is_registered
FROM model_runs r JOIN final_metrics USING (run_id)
WHERE run_status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY experiment, metric_name
                           ORDER BY if(metric_name = 'rmse', value, -value), start_time DESC, run_id) = 1
