WITH e AS (SELECT DISTINCT * FROM run_events),
     firsts AS (SELECT run_id, arg_min(job_namespace, event_time) AS job_namespace,
                       arg_min(job_name, event_time) AS job_name FROM e GROUP BY run_id),
     terminal AS (SELECT run_id, event_time AS ended_at, event_type AS state, row_count
                  FROM e WHERE event_type IN ('COMPLETE', 'FAIL')
                  QUALIFY row_number() OVER (PARTITION BY run_id
                                             ORDER BY event_time DESC, (event_type = 'FAIL') DESC, row_count DESC NULLS LAST) = 1),
     runs AS (SELECT f.job_namespace, f.job_name, coalesce(t.state, 'RUNNING') AS state, t.ended_at, t.row_count
              FROM firsts f LEFT JOIN terminal t USING (run_id))
SELECT job_namespace, job_name, count(*) AS runs,
       count(*) FILTER (WHERE state = 'COMPLETE') AS completed,
       count(*) FILTER (WHERE state = 'FAIL') AS failed,
       count(*) FILTER (WHERE state = 'RUNNING') AS running,
       max(ended_at) FILTER (WHERE state = 'COMPLETE') AS last_success_at,
       coalesce(sum(row_count) FILTER (WHERE state = 'COMPLETE'), 0)::BIGINT AS rows_written
FROM runs
GROUP BY job_namespace, job_name
