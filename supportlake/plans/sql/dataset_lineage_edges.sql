WITH e AS (SELECT run_id, job_namespace, job_name, unnest(inputs) AS i, outputs
           FROM run_events WHERE event_type = 'COMPLETE'),
     p AS (SELECT run_id, job_namespace, job_name, i, unnest(outputs) AS o FROM e)
SELECT i.namespace AS input_namespace, i.name AS input_name, job_namespace, job_name,
       o.namespace AS output_namespace, o.name AS output_name, count(DISTINCT run_id) AS runs
FROM p
GROUP BY ALL
