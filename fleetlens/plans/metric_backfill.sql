-- Samples in stored metric-server responses that the metric feed has nothing near.
WITH bodies AS (
  SELECT * EXCLUDE (body), CAST(body AS JSON) AS doc FROM (SELECT * FROM metric_responses WHERE json_valid(body))
), elements AS (
  SELECT * EXCLUDE (doc), unnest(CAST(doc -> '$.data.result' AS JSON[])) AS e FROM bodies WHERE doc ->> '$.status' = 'success'
), numbers AS (
  SELECT response_id, cluster_name, deployment_env, region, metric, requested_at, TRY_CAST(e ->> '$.metric.node_id' AS BIGINT) AS node_id,
         make_timestamptz(CAST(TRY_CAST(e ->> '$.value[0]' AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS ts,
         TRY_CAST(e ->> '$.value[1]' AS DOUBLE) AS value
  FROM elements
), once AS (
  SELECT * FROM numbers WHERE node_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region, node_id, metric, ts
                             ORDER BY requested_at DESC, response_id DESC, value DESC) = 1
)
SELECT cluster_name, deployment_env, region, node_id, metric, ts, value, response_id
FROM once o WHERE NOT EXISTS (
  SELECT 1 FROM metric_samples m
  WHERE (m.cluster_name, m.deployment_env, m.region, m.node_id, m.metric) = (o.cluster_name, o.deployment_env, o.region, o.node_id, o.metric)
    AND m.value IS NOT NULL AND m.ts > o.ts - INTERVAL 60 SECOND AND m.ts < o.ts + INTERVAL 60 SECOND)
