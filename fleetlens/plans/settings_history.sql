-- Each time that a cluster setting kept one value over the readable catalog collections.
WITH collections AS (
  SELECT cluster_name, deployment_env, region, collected_at, settings FROM catalog_snapshots
  WHERE collection_error IS NULL AND settings IS NOT NULL
), times AS (
  SELECT *, row_number() OVER cluster AS place, lead(collected_at) OVER cluster AS after
  FROM (SELECT DISTINCT cluster_name, deployment_env, region, collected_at FROM collections)
  WINDOW cluster AS (PARTITION BY cluster_name, deployment_env, region ORDER BY collected_at)
), listed AS (
  SELECT cluster_name, deployment_env, region, collected_at, s.variable AS variable, max(s.value) AS value
  FROM (SELECT * EXCLUDE (settings), unnest(settings) AS s FROM collections) WHERE s.variable IS NOT NULL GROUP BY ALL
), places AS (
  -- in an unbroken run of one value, the collection's place less the row's own is constant
  SELECT *, place - row_number() OVER (PARTITION BY cluster_name, deployment_env, region, variable, value ORDER BY place) AS run
  FROM listed JOIN times USING (cluster_name, deployment_env, region, collected_at)
), runs AS (
  SELECT cluster_name, deployment_env, region, variable, value, min(collected_at) AS valid_from, max_by(place, place) AS last_place,
         min(place) AS first_place
  FROM places GROUP BY cluster_name, deployment_env, region, variable, value, run
)
SELECT r.cluster_name, r.deployment_env, r.region, r.variable, r.value, r.valid_from, t.after AS valid_to,
       CASE WHEN first_place = 1 THEN 'first' WHEN p.place IS NULL THEN 'added' ELSE 'changed' END AS change
FROM runs r
JOIN times t ON (r.cluster_name, r.deployment_env, r.region, r.last_place) = (t.cluster_name, t.deployment_env, t.region, t.place)
LEFT JOIN places p ON (r.cluster_name, r.deployment_env, r.region, r.variable, r.first_place - 1)
                    = (p.cluster_name, p.deployment_env, p.region, p.variable, p.place)
