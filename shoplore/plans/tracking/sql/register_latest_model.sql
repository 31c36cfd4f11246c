SELECT model_name, model_version, run_id, model_uri, false AS is_new FROM model_registry
UNION ALL
(SELECT 'recsys-v1', (SELECT coalesce(max(model_version), 0) + 1 FROM model_registry WHERE model_name = 'recsys-v1'),
        run_id, 'runs:/' || run_id || '/als-model', true
 FROM model_runs
 WHERE experiment = 'recommendations'
 ORDER BY start_time DESC, run_id
 LIMIT 1)
