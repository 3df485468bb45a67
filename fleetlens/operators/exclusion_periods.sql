-- When each zone was excluded from node discovery. Each accepted request replaces the cluster's set of zones.
WITH named AS (
  SELECT *, CASE WHEN trim(coalesce(zones, '')) IN ('none', 'None', '') THEN []::VARCHAR[]
                 ELSE list_filter(list_transform(string_split(zones, ','), lambda z: trim(z)), lambda z: z <> '') END AS azs
  FROM exclusion_requests WHERE requested_at <= TIMESTAMPTZ '2026-12-01 03:00:00+00'
), accepted AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_name, deployment_env, region ORDER BY requested_at) AS place
  FROM (SELECT * FROM named WHERE len(list_filter(azs, lambda z: z NOT IN (region || 'a', region || 'b', region || 'c'))) = 0
        QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region, requested_at ORDER BY request_id DESC) = 1)
), starts AS (
  SELECT a.*, unnest(list_distinct(a.azs)) AS zone, b.azs AS before
  FROM accepted a LEFT JOIN accepted b ON (a.cluster_name, a.deployment_env, a.region, a.place) = (b.cluster_name, b.deployment_env, b.region, b.place + 1)
)
SELECT s.cluster_name, s.deployment_env, s.region, s.zone, s.requested_at AS started_at, min(e.requested_at) AS ended_at,
       any_value(s.requested_by) AS excluded_by,
       (epoch_us(coalesce(min(e.requested_at), TIMESTAMPTZ '2026-12-01 03:00:00+00')) - epoch_us(s.requested_at)) / 3.6e9 AS hours
FROM starts s LEFT JOIN accepted e ON (s.cluster_name, s.deployment_env, s.region) = (e.cluster_name, e.deployment_env, e.region)
  AND e.place > s.place AND NOT list_contains(e.azs, s.zone)
WHERE NOT coalesce(list_contains(s.before, s.zone), false)
GROUP BY s.cluster_name, s.deployment_env, s.region, s.zone, s.requested_at
