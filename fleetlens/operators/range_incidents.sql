-- Periods in which a cluster had ranges with a problem; bad minutes up to five apart belong together.
WITH polls AS (
  SELECT cluster_name, deployment_env, region, node_id, stores, observed_at, date_trunc('minute', observed_at) AS minute
  FROM node_status WHERE observed_at <= TIMESTAMPTZ '2026-12-01 03:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region, node_id, minute ORDER BY observed_at DESC) = 1
), bad AS (
  SELECT cluster_name, deployment_env, region, problem, minute, sum(coalesce(s.metrics['ranges.' || problem], 0)) AS total
  FROM (SELECT *, unnest(stores) AS s FROM polls), (VALUES ('unavailable'), ('underreplicated'), ('overreplicated')) p(problem)
  GROUP BY ALL HAVING total > 0
), starts AS (
  SELECT b.* FROM bad b WHERE NOT EXISTS (
    SELECT 1 FROM bad a WHERE (a.cluster_name, a.deployment_env, a.region, a.problem) = (b.cluster_name, b.deployment_env, b.region, b.problem)
      AND a.minute < b.minute AND a.minute >= b.minute - INTERVAL 5 MINUTE)
)
SELECT b.cluster_name, b.deployment_env, b.region, b.problem, s.minute AS started_at, max(b.minute) AS last_bad_at,
       CAST(count(*) AS INTEGER) AS bad_minutes, max(b.total) AS peak,
       max(b.minute) >= TIMESTAMPTZ '2026-12-01 02:55:00+00' AS ongoing
FROM bad b ASOF JOIN starts s ON (b.cluster_name = s.cluster_name AND b.deployment_env = s.deployment_env AND b.region = s.region
                                  AND b.problem = s.problem AND b.minute >= s.minute)
GROUP BY ALL
