WITH e AS (SELECT DISTINCT * FROM run_events),
     firsts AS (SELECT run_id, arg_min(job_namespace, event_time) AS job_namespace,
                       arg_min(job_name, event_time) AS job_name,
                       min(event_time) FILTER (WHERE event_type = 'START') AS started_at
                FROM e GROUP BY run_id),
     terminal AS (SELECT run_id, event_time AS ended_at, event_type AS state, row_count
                  FROM e WHERE event_type IN ('COMPLETE', 'FAIL')
                  QUALIFY row_number() OVER (PARTITION BY run_id
                                             ORDER BY event_time DESC, (event_type = 'FAIL') DESC, row_count DESC NULLS LAST) = 1)
SELECT f.run_id, f.job_namespace, f.job_name, f.started_at, t.ended_at, coalesce(t.state, 'RUNNING') AS state,
       (epoch_us(t.ended_at) - epoch_us(f.started_at)) / 1e6 AS duration_seconds, t.row_count
FROM firsts f LEFT JOIN terminal t USING (run_id)
