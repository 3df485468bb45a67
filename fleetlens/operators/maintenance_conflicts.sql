-- Blocking jobs and other disruptive runs on a cluster during each repave, upgrade or scale-out.
WITH spans AS (
  SELECT run_id, cluster_name, deployment_env, region, l.operation_type AS operation_type, started_at,
         coalesce(CASE WHEN l.status <> 'running' THEN l.updated_at END, TIMESTAMPTZ '2026-12-01 03:00:00+00') AS ended_at
  FROM (SELECT run_id, cluster_name, deployment_env, region, min(created_at) AS started_at,
               first({'updated_at': updated_at, 'status': status, 'operation_type': operation_type}
                     ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, operation_type DESC NULLS LAST) AS l
        FROM maintenance_runs GROUP BY run_id, cluster_name, deployment_env, region)
  WHERE l.operation_type IN ('repave', 'upgrade', 'scale_out')
)
SELECT s.run_id, cluster_name, deployment_env, region, 'job' AS kind, CAST(job_id AS VARCHAR) AS subject, max(job_type) AS detail,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM spans s JOIN job_status j USING (cluster_name, deployment_env, region)
WHERE j.status = 'running' AND job_type IN ('BACKUP', 'RESTORE', 'SCHEMA CHANGE', 'ROW LEVEL TTL')
  AND observed_at >= s.started_at AND observed_at < s.ended_at
GROUP BY s.run_id, cluster_name, deployment_env, region, job_id
UNION ALL
SELECT s.run_id, cluster_name, deployment_env, region, 'run', o.run_id, o.operation_type,
       greatest(s.started_at, o.started_at), least(s.ended_at, o.ended_at)
FROM spans s JOIN spans o USING (cluster_name, deployment_env, region)
WHERE s.run_id <> o.run_id AND greatest(s.started_at, o.started_at) < least(s.ended_at, o.ended_at)
