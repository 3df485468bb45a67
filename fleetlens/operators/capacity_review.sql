-- Nodes that each cluster has against those that its peak CPU load of the last three hours needs.
WITH clean AS (
  SELECT * FROM metric_samples
  WHERE metric = 'cpu_normalized' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-01 03:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region, node_id, ts ORDER BY received_at DESC, value DESC) = 1
), loads AS (
  SELECT cluster_name, deployment_env, region, since, CAST(sum(CAST(mean AS DECIMAL(28, 12))) AS DOUBLE) AS load, count(*) AS n
  FROM (SELECT cluster_name, deployment_env, region, node_id, time_bucket(INTERVAL 5 MINUTE, ts) AS since, avg(value) AS mean
        FROM clean GROUP BY ALL)
  GROUP BY ALL
), peaks AS (
  SELECT cluster_name, deployment_env, region, CAST(max_by(n, since) AS INTEGER) AS nodes, max(load) AS peak_load,
         first(since ORDER BY load DESC, since) AS peak_at
  FROM loads GROUP BY ALL
)
SELECT *, CAST(greatest(3, ceil(peak_load / 1.5) * 3) AS INTEGER) AS needed, needed - nodes AS change FROM peaks
