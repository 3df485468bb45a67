"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each statement reads the exported tables as views named after them and
uses the jobs' defaults (``as_of`` 2026-12-01 03:00:00 UTC). The shared
pieces are common table expressions; a statement is ``WITH`` the pieces it
needs followed by its own ``SELECT``. Tests run each statement in DuckDB
and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

AS_OF = "TIMESTAMPTZ '2026-12-01 03:00:00+00'"
AS_OF_EPOCH = 1796094000  # epoch seconds of AS_OF
KEY = "cluster_name, deployment_env, region"

# --- shared pieces -----------------------------------------------------------------

TAGGED_GROUPS = r"""tagged_groups AS (
  SELECT DISTINCT ON (group_name)
         regexp_extract(v, '^(.*)_([^_]*)$', 1) AS cluster_name,
         regexp_extract(v, '^(.*)_([^_]*)$', 2) AS deployment_env,
         region, group_name, min_size, max_size, desired_capacity, instances, balancer, captured_at
  FROM (SELECT *, list_filter(tags, lambda t: t.key = 'db_cluster')[1].value AS v FROM scaling_groups)
  WHERE contains(v, '_')
)"""

GROUP_MEMBERS = r"""group_members AS (
  SELECT cluster_name, deployment_env, region, group_name, instance_id,
         s.availability_zone AS availability_zone, s.health_status AS health_status,
         s.lifecycle_state AS lifecycle_state
  FROM (SELECT cluster_name, deployment_env, region, group_name, m.instance_id AS instance_id,
               min({'availability_zone': m.availability_zone, 'health_status': m.health_status,
                    'lifecycle_state': m.lifecycle_state}) AS s
        FROM (SELECT cluster_name, deployment_env, region, group_name, unnest(instances) AS m FROM tagged_groups)
        GROUP BY cluster_name, deployment_env, region, group_name, m.instance_id)
)"""

CLUSTER_MEMBERS = r"""cluster_members AS (
  SELECT cluster_name, deployment_env, region, instance_id,
         min({'availability_zone': availability_zone, 'health_status': health_status,
              'lifecycle_state': lifecycle_state}).lifecycle_state AS lifecycle_state,
         min({'availability_zone': availability_zone, 'health_status': health_status,
              'lifecycle_state': lifecycle_state}).availability_zone AS availability_zone
  FROM group_members GROUP BY cluster_name, deployment_env, region, instance_id
)"""

LB_MEMBERS = r"""lb_members AS (
  SELECT cluster_name, deployment_env, region, group_name, lb_name, m.instance_id AS instance_id, min(m.state) AS state
  FROM (SELECT cluster_name, deployment_env, region, group_name, balancer.name AS lb_name,
               unnest(CASE WHEN len(balancer.members) > 0 THEN balancer.members
                           ELSE [NULL::STRUCT(instance_id VARCHAR, state VARCHAR)] END) AS m
        FROM tagged_groups WHERE balancer IS NOT NULL)
  GROUP BY cluster_name, deployment_env, region, group_name, lb_name, m.instance_id
)"""

FLEET_CLUSTERS = r"""fleet_clusters AS (
  SELECT cluster_name, deployment_env, region, count(DISTINCT group_name) AS group_count
  FROM (SELECT group_name, region, env AS deployment_env,
               substr(group_name, 1, strpos(group_name, '_' || env || '-') - 1) AS cluster_name
        FROM (SELECT group_name, region, string_split(v, '_')[-1] AS env
              FROM (SELECT *, list_filter(tags, lambda t: t.key = 'db_cluster')[1].value AS v FROM scaling_groups)
              WHERE v IS NOT NULL)
        WHERE strpos(group_name, '_' || env || '-') > 0)
  GROUP BY cluster_name, deployment_env, region
)"""

TAGGED_INSTANCES = r"""tagged_instances AS (
  SELECT DISTINCT ON (instance_id)
         regexp_extract(v, '^(.*)_([^_]*)$', 1) AS cluster_name,
         regexp_extract(v, '^(.*)_([^_]*)$', 2) AS deployment_env,
         region, instance_id, state, private_ip, launch_time, instance_type, availability_zone, captured_at, volumes
  FROM (SELECT *, list_filter(tags, lambda t: t.key = 'db_cluster')[1].value AS v FROM instances)
  WHERE contains(v, '_')
)"""

LIVE_INSTANCES = r"""live_instances AS (
  SELECT * FROM tagged_instances WHERE state NOT IN ('terminated', 'shutting-down')
)"""

SCAN_NODES = rf"""scan_nodes AS (
  SELECT cluster_name, deployment_env, region, node_id, observed_at,
         CASE WHEN contains(address, ':') THEN regexp_extract(address, '^(.*):[^:]*$', 1) ELSE address END AS host,
         TRY_CAST(CASE WHEN contains(address, ':') THEN regexp_extract(address, ':([^:]*)$', 1) END AS INTEGER) AS port,
         CASE WHEN contains(locality, 'az=') THEN regexp_extract(locality, 'az=([^,]*)', 1) END AS availability_zone,
         server_version, build_tag, started_at, updated_at, sql_conns, stores
  FROM node_status WHERE observed_at <= {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region, node_id ORDER BY observed_at DESC) = 1
)"""

STORE_METRICS = r"""store_metrics AS (
  SELECT cluster_name, deployment_env, region, node_id, s.store_id AS store_id,
         CAST(trunc(map_extract_value(s.metrics, 'replicas')) AS BIGINT) AS replicas,
         CAST(trunc(map_extract_value(s.metrics, 'ranges.overreplicated')) AS BIGINT) AS overreplicated,
         CAST(trunc(map_extract_value(s.metrics, 'ranges.unavailable')) AS BIGINT) AS unavailable,
         CAST(trunc(map_extract_value(s.metrics, 'ranges.underreplicated')) AS BIGINT) AS underreplicated,
         CAST(trunc(map_extract_value(s.metrics, 'range.snapshots.applied-initial')) AS BIGINT) AS applied_snapshots
  FROM (SELECT cluster_name, deployment_env, region, node_id, unnest(stores) AS s FROM scan_nodes)
)"""

LATEST_CATALOG = rf"""latest_catalog AS (
  SELECT * FROM catalog_snapshots WHERE collected_at <= {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region ORDER BY collected_at DESC) = 1
)"""

GOOD_CATALOG = rf"""good_catalog AS (
  SELECT * FROM catalog_snapshots WHERE collected_at <= {AS_OF} AND collection_error IS NULL
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region ORDER BY collected_at DESC) = 1
)"""

CATALOG_STATE = r"""catalog_state AS (
  SELECT c.cluster_name, c.deployment_env, c.region,
         (lc.collected_at IS NOT NULL AND lc.collection_error IS NULL) AS readable,
         lc.schedules, lc.zone_config, lc.protected_timestamps
  FROM fleet_clusters c LEFT JOIN latest_catalog lc USING (cluster_name, deployment_env, region)
)"""

JOB_SNAPSHOT = rf"""job_snapshot AS (
  SELECT * FROM job_status WHERE observed_at <= {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region, job_id
                             ORDER BY observed_at DESC, (poll_goal IS NOT NULL) DESC, status DESC) = 1
)"""

RECENT_JOBS = rf"""recent_jobs AS (
  SELECT cluster_name, deployment_env, region, job_id, job_type, status, running_status, error, description,
         finished, high_water_timestamp, coordinator_id
  FROM job_snapshot
  WHERE job_type IN ('CHANGEFEED', 'BACKUP', 'RESTORE', 'SCHEMA CHANGE', 'ROW LEVEL TTL')
    AND job_type NOT IN ('AUTO CREATE STATS', 'AUTO SCHEMA TELEMETRY', 'AUTO SPAN CONFIG RECONCILIATION',
                         'AUTO SQL STATS COMPACTION')
    AND (finished IS NULL OR finished > {AS_OF} - INTERVAL 12 HOUR)
)"""

CF_METRICS = rf"""cf_metrics AS (
  SELECT cluster_name, deployment_env, region, job_id, status, running_status, error, description,
         CAST((CAST(floor(high_water_timestamp) AS HUGEINT) + 500000000) // 1000000000 - {AS_OF_EPOCH} AS BIGINT)
           AS latency,
         CAST((epoch_us(finished) + 500000) // 1000000 - {AS_OF_EPOCH} AS BIGINT) AS finished_ago_seconds,
         coalesce(contains(description, 'initial_scan = ''only'''), false) AS is_initial_scan_only
  FROM recent_jobs WHERE job_type = 'CHANGEFEED'
)"""

CF_VERDICTS = r"""cf_verdicts AS (
  SELECT cluster_name, deployment_env, region, job_id, status, latency,
         CAST(CASE
           WHEN status IN ('succeeded', 'canceled') THEN 1
           WHEN status = 'running' AND latency > -1800 THEN 2
           WHEN status = 'running' AND latency <= -1800 AND is_initial_scan_only THEN 3
           WHEN status = 'running' AND latency <= -1800 THEN 4
           WHEN status = 'running' AND latency IS NULL AND NOT is_initial_scan_only THEN 5
           WHEN status = 'paused' AND latency < -300 THEN 6
           WHEN status = 'failed' AND finished_ago_seconds > 259200 THEN 7
           WHEN status = 'running' AND contains(running_status, 'retryable error')
                AND (latency IS NULL OR latency < -300) THEN 8
           ELSE 9 END AS INTEGER) AS rule
  FROM cf_metrics
)"""

REPAVES = r"""repaves AS (
  SELECT cluster_name, deployment_env, region, run_id, status, requested_capacity,
         coalesce(old_instance_ids, []::VARCHAR[]) AS old_instance_ids
  FROM maintenance_runs WHERE operation_type = 'repave'
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region
                             ORDER BY created_at DESC, updated_at DESC NULLS LAST, run_id DESC) = 1
), running_repaves AS (
  SELECT * FROM repaves WHERE status = 'running'
)"""

GENERATIONS = r"""node_inst AS (
  SELECT n.cluster_name, n.deployment_env, n.region, n.node_id, min(l.instance_id) AS instance_id
  FROM scan_nodes n JOIN live_instances l
    ON l.cluster_name = n.cluster_name AND l.deployment_env = n.deployment_env AND l.region = n.region
   AND l.private_ip = n.host
  GROUP BY n.cluster_name, n.deployment_env, n.region, n.node_id
), generations AS (
  SELECT ni.cluster_name, ni.deployment_env, ni.region, ni.node_id, ni.instance_id,
         CASE WHEN list_contains(r.old_instance_ids, ni.instance_id) THEN 'old' ELSE 'new' END AS generation
  FROM node_inst ni JOIN running_repaves r USING (cluster_name, deployment_env, region)
)"""

CHECK_LOG = r"""check_log AS (
  SELECT cluster_name, deployment_env, region, account, workflow_id, check_type,
         k.started_at AS exec_time, k.check_result AS check_result, k.check_output AS check_output,
         k.attempt_seq AS kept_seq, k AS kept
  FROM (SELECT cluster_name, deployment_env, region, account, workflow_id, check_type,
               min({'attempt_seq': attempt_seq, 'started_at': started_at, 'check_result': check_result,
                    'check_output': check_output}) AS k
        FROM check_runs WHERE status = 'Success'
        GROUP BY cluster_name, deployment_env, region, account, workflow_id, check_type)
)"""

RETRY_STATE = r"""attempts AS (
  SELECT DISTINCT workflow_id, cluster_name, deployment_env, region, account, attempt_seq, check_type, status
  FROM check_runs
), starts AS (
  SELECT *, CASE WHEN coalesce(lag(status) OVER (PARTITION BY workflow_id, cluster_name, deployment_env, region,
                                                 account ORDER BY attempt_seq) <> 'Failure', true)
                 THEN 1 ELSE 0 END AS is_start
  FROM attempts
), marked AS (
  SELECT *, sum(is_start) OVER (PARTITION BY workflow_id, cluster_name, deployment_env, region, account
                                ORDER BY attempt_seq) AS island
  FROM starts
), counted AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY workflow_id, cluster_name, deployment_env, region, account, island
                                    ORDER BY attempt_seq) - 1 AS INTEGER) AS retry_count
  FROM marked
), cut AS (
  SELECT *, min(CASE WHEN retry_count > 3 THEN attempt_seq END)
              OVER (PARTITION BY workflow_id, cluster_name, deployment_env, region, account) AS cut_seq
  FROM counted
), retry_state AS (
  SELECT workflow_id, cluster_name, deployment_env, region, account, attempt_seq, check_type,
         CASE WHEN retry_count > 3 THEN 'Failed' ELSE status END AS status, retry_count
  FROM cut WHERE cut_seq IS NULL OR attempt_seq <= cut_seq
)"""


def _with(*pieces: str) -> str:
    return "WITH " + ",\n".join(pieces) + "\n"


# --- statements ------------------------------------------------------------------

SCAN_SCALING_GROUPS_SQL = _with(TAGGED_GROUPS) + f"""
SELECT {KEY}, group_name, min_size, max_size, desired_capacity,
       CAST(coalesce(len(instances), 0) AS INTEGER) AS member_count, balancer IS NOT NULL AS has_balancer, captured_at
FROM tagged_groups"""

SCAN_GROUP_MEMBERS_SQL = _with(TAGGED_GROUPS, GROUP_MEMBERS) + "SELECT * FROM group_members"

SCAN_LB_MEMBERS_SQL = _with(TAGGED_GROUPS, LB_MEMBERS) + "SELECT * FROM lb_members"

SCAN_INSTANCES_SQL = _with(TAGGED_INSTANCES) + f"""
SELECT {KEY}, instance_id, state, private_ip, launch_time, instance_type, availability_zone, captured_at
FROM tagged_instances"""

LIVE_INSTANCES_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES) + f"""
SELECT {KEY}, instance_id, state, private_ip, launch_time, instance_type, availability_zone, captured_at
FROM live_instances"""

SCAN_VOLUMES_SQL = _with(TAGGED_INSTANCES) + f"""
SELECT {KEY}, instance_id, v.volume_id, v.volume_type, v.size, v.iops, v.throughput
FROM (SELECT {KEY}, instance_id, unnest(volumes) AS v FROM tagged_instances)
WHERE v.volume_type IN ('gp2', 'io1', 'io2', 'st1', 'sc1') AND v.size IS DISTINCT FROM 8"""

SCAN_NODES_SQL = _with(SCAN_NODES) + f"""
SELECT {KEY}, node_id, observed_at, host, port, availability_zone, server_version, build_tag, started_at,
       updated_at, sql_conns
FROM scan_nodes"""

SCAN_STORE_METRICS_SQL = _with(SCAN_NODES, STORE_METRICS) + "SELECT * FROM store_metrics"

SCAN_CATALOG_SQL = f"""
WITH latest AS (
  SELECT {KEY}, status FROM maintenance_runs
  QUALIFY row_number() OVER (PARTITION BY {KEY}, run_id ORDER BY updated_at DESC NULLS LAST, status DESC) = 1
)
SELECT j.* FROM job_status j
WHERE EXISTS (SELECT 1 FROM latest l WHERE l.status = 'running' AND l.cluster_name = j.cluster_name
              AND l.deployment_env = j.deployment_env AND l.region = j.region)"""

SCAN_SETTINGS_SQL = _with(GOOD_CATALOG) + f"""
SELECT {KEY}, collected_at, s.variable, s.value, s.setting_type, s.description,
       CASE WHEN regexp_matches(trim(s.value), '^([0-9]+(\\.[0-9]+)?) (B|KiB|MiB|GiB|TiB)$') THEN
         CAST(regexp_extract(trim(s.value), '^([0-9]+(\\.[0-9]+)?) ', 1) AS DOUBLE) *
         CASE regexp_extract(trim(s.value), ' (B|KiB|MiB|GiB|TiB)$', 1)
           WHEN 'B' THEN 1.0 / 1048576 WHEN 'KiB' THEN 1.0 / 1024 WHEN 'MiB' THEN 1.0
           WHEN 'GiB' THEN 1024.0 WHEN 'TiB' THEN 1048576.0 END
       END AS value_mib
FROM (SELECT {KEY}, collected_at, unnest(settings) AS s FROM good_catalog)"""

CLEAN_METRIC_SAMPLES_SQL = f"""
SELECT {KEY}, node_id, metric, ts, m.value AS value, m.received_at AS received_at
FROM (SELECT {KEY}, node_id, metric, ts, max({{'received_at': received_at, 'value': value}}) AS m
      FROM metric_samples WHERE value IS NOT NULL
      GROUP BY {KEY}, node_id, metric, ts)"""

JOB_SNAPSHOT_AS_OF_SQL = _with(JOB_SNAPSHOT) + f"""
SELECT {KEY}, job_id, observed_at, job_type, status, running_status, error, description, created, finished,
       high_water_timestamp, coordinator_id, poll_goal, workflow_id
FROM job_snapshot"""

CLUSTER_CATALOG_SQL = _with(FLEET_CLUSTERS) + "SELECT * FROM fleet_clusters ORDER BY cluster_name, deployment_env, region"

CLUSTER_IDENTITY_SQL = _with(FLEET_CLUSTERS) + f"""
SELECT {KEY}, cluster_name AS canonical_name, cluster_name || '_' || deployment_env AS tag,
       replace(cluster_name, '_', '-') || '-' || deployment_env AS display_name,
       substr(replace(cluster_name, '_', '-') || '-' || deployment_env, 1, 32) AS lb_name,
       cluster_name AS credential_tag
FROM fleet_clusters"""

INSTANCE_NODE_MAP_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES) + """
SELECT l.cluster_name, l.deployment_env, l.region, l.instance_id, l.private_ip, min(n.node_id) AS node_id
FROM live_instances l LEFT JOIN scan_nodes n
  ON n.cluster_name = l.cluster_name AND n.deployment_env = l.deployment_env AND n.region = l.region
 AND n.host = l.private_ip
GROUP BY l.cluster_name, l.deployment_env, l.region, l.instance_id, l.private_ip"""

REPLACEMENT_NODES_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES, REPAVES, GENERATIONS) + \
    "SELECT * FROM generations"

VERSION_CHECK_SQL = _with(SCAN_NODES, FLEET_CLUSTERS, LATEST_CATALOG, CATALOG_STATE) + f"""
, n AS (
  SELECT {KEY}, node_id, build_tag,
         server_version <> array_to_string(string_split(regexp_replace(build_tag, '^v', ''), '.')[1:2], '.') AS bad
  FROM scan_nodes
), per_tag AS (
  SELECT {KEY}, build_tag,
         build_tag || ':' || array_to_string(list_transform(list_sort(array_agg(node_id)), lambda x: CAST(x AS VARCHAR)), ',')
           AS tag_text
  FROM n GROUP BY {KEY}, build_tag
), per AS (
  SELECT {KEY}, count(*) AS tags, list_sort(array_agg(tag_text)) AS tag_nodes FROM per_tag GROUP BY {KEY}
), bad AS (
  SELECT {KEY}, list_transform(list_sort(array_agg(node_id)), lambda x: CAST(x AS VARCHAR)) AS bad_ids
  FROM n WHERE bad GROUP BY {KEY}
)
SELECT s.cluster_name, s.deployment_env, s.region, 'version_mismatch_check' AS check_type,
       CASE WHEN NOT s.readable THEN 'error' WHEN b.bad_ids IS NOT NULL THEN 'fail'
            WHEN p.tags > 1 THEN 'fail' ELSE 'pass' END AS check_result,
       CASE WHEN NOT s.readable THEN []::VARCHAR[] WHEN b.bad_ids IS NOT NULL THEN b.bad_ids
            WHEN p.tags > 1 THEN p.tag_nodes ELSE []::VARCHAR[] END AS details
FROM catalog_state s LEFT JOIN per p USING ({KEY}) LEFT JOIN bad b USING ({KEY})"""

PROTECTED_TIMESTAMP_CHECK_SQL = _with(FLEET_CLUSTERS, LATEST_CATALOG, CATALOG_STATE) + f"""
, stale AS (
  SELECT {KEY}, list_sort(array_agg(r.record_id)) AS ids
  FROM (SELECT {KEY}, unnest(protected_timestamps) AS r FROM catalog_state WHERE readable)
  WHERE r.ts < CAST({AS_OF_EPOCH - 90000} AS DECIMAL(38, 10)) * 1000000000
  GROUP BY {KEY}
)
SELECT s.cluster_name, s.deployment_env, s.region, 'ptr_health_check' AS check_type,
       CASE WHEN NOT s.readable THEN 'error' WHEN st.ids IS NOT NULL THEN 'fail' ELSE 'pass' END AS check_result,
       CASE WHEN s.readable THEN coalesce(st.ids, []::VARCHAR[]) ELSE []::VARCHAR[] END AS details
FROM catalog_state s LEFT JOIN stale st USING ({KEY})"""

LB_HEALTH_CHECK_SQL = _with(FLEET_CLUSTERS, TAGGED_GROUPS, GROUP_MEMBERS, LB_MEMBERS) + f"""
, has_lb AS (SELECT {KEY}, bool_or(balancer IS NOT NULL) AS has_lb FROM tagged_groups GROUP BY {KEY}),
healthy AS (SELECT {KEY}, count(*) FILTER (WHERE health_status = 'Healthy') AS healthy FROM group_members GROUP BY {KEY}),
oos AS (SELECT {KEY}, list_sort(list_distinct(array_agg(instance_id))) AS ids
        FROM lb_members WHERE state = 'OutOfService' AND instance_id IS NOT NULL GROUP BY {KEY})
SELECT c.cluster_name, c.deployment_env, c.region, 'etl_health_check' AS check_type,
       CASE WHEN NOT coalesce(h.has_lb, false) THEN 'skipped'
            WHEN coalesce(he.healthy, 0) = 0 THEN 'pass'
            WHEN o.ids IS NOT NULL THEN 'fail' ELSE 'pass' END AS check_result,
       CASE WHEN NOT coalesce(h.has_lb, false) THEN []::VARCHAR[]
            ELSE coalesce(o.ids, []::VARCHAR[]) END AS details
FROM fleet_clusters c LEFT JOIN has_lb h USING ({KEY}) LEFT JOIN healthy he USING ({KEY}) LEFT JOIN oos o USING ({KEY})
WHERE c.deployment_env <> 'staging'"""

AZ_BALANCE_CHECK_SQL = _with(FLEET_CLUSTERS, TAGGED_INSTANCES, LIVE_INSTANCES) + f"""
, counts AS (
  SELECT c.cluster_name, c.deployment_env, c.region,
         count(l.instance_id) FILTER (WHERE l.availability_zone = c.region || 'a') AS na,
         count(l.instance_id) FILTER (WHERE l.availability_zone = c.region || 'b') AS nb,
         count(l.instance_id) FILTER (WHERE l.availability_zone = c.region || 'c') AS nc
  FROM fleet_clusters c LEFT JOIN live_instances l USING ({KEY})
  GROUP BY c.cluster_name, c.deployment_env, c.region
)
SELECT {KEY}, 'az_health_check' AS check_type,
       CASE WHEN na = nb AND nb = nc THEN 'pass' ELSE 'fail' END AS check_result,
       list_sort([region || 'a:' || na, region || 'b:' || nb, region || 'c:' || nc]) AS details
FROM counts"""

ZONE_CONFIG_CHECK_SQL = _with(FLEET_CLUSTERS, LATEST_CATALOG, CATALOG_STATE) + f"""
, parsed AS (
  SELECT *, CASE WHEN regexp_matches(zone_config, 'num_replicas\\s*=\\s*[0-9]+')
                 THEN TRY_CAST(regexp_extract(zone_config, 'num_replicas\\s*=\\s*([0-9]+)', 1) AS BIGINT) END AS n
  FROM catalog_state
)
SELECT {KEY}, 'zone_config_health_check' AS check_type,
       CASE WHEN NOT readable THEN 'error' WHEN n = 5 THEN 'pass' ELSE 'fail' END AS check_result,
       CASE WHEN readable AND n IS NOT NULL THEN [CAST(n AS VARCHAR)] ELSE []::VARCHAR[] END AS details
FROM parsed"""

BACKUP_SCHEDULE_CHECK_SQL = _with(FLEET_CLUSTERS, LATEST_CATALOG, CATALOG_STATE) + f"""
, counted AS (
  SELECT *, coalesce(len(list_filter(schedules, lambda s: s.label = 'backup_schedule' AND s.schedule_status = 'ACTIVE')), 0)
           AS n
  FROM catalog_state
)
SELECT {KEY}, 'backup_health_check' AS check_type,
       CASE WHEN NOT readable THEN 'error' WHEN n = 2 THEN 'pass' ELSE 'fail' END AS check_result,
       CASE WHEN readable THEN [CAST(n AS VARCHAR)] ELSE []::VARCHAR[] END AS details
FROM counted"""

ORPHAN_CHECK_SQL = _with(FLEET_CLUSTERS, LATEST_CATALOG, CATALOG_STATE, TAGGED_INSTANCES, LIVE_INSTANCES,
                         SCAN_NODES) + f"""
, mapped AS (
  SELECT l.cluster_name, l.deployment_env, l.region, l.instance_id, min(n.node_id) AS node_id
  FROM live_instances l LEFT JOIN scan_nodes n
    ON n.cluster_name = l.cluster_name AND n.deployment_env = l.deployment_env AND n.region = l.region
   AND n.host = l.private_ip
  GROUP BY l.cluster_name, l.deployment_env, l.region, l.instance_id
), inst AS (
  SELECT {KEY}, count(*) AS n_live,
         list_sort(coalesce(array_agg(instance_id) FILTER (WHERE node_id IS NULL), [])) AS orphans
  FROM mapped GROUP BY {KEY}
), nodes AS (SELECT {KEY}, count(*) AS n_nodes FROM scan_nodes GROUP BY {KEY})
SELECT s.cluster_name, s.deployment_env, s.region, 'orphan_health_check' AS check_type,
       CASE WHEN NOT s.readable THEN 'error'
            WHEN coalesce(i.n_live, 0) = coalesce(n.n_nodes, 0) THEN 'pass' ELSE 'fail' END AS check_result,
       CASE WHEN s.readable THEN coalesce(i.orphans, []::VARCHAR[]) ELSE []::VARCHAR[] END AS details
FROM catalog_state s LEFT JOIN inst i USING ({KEY}) LEFT JOIN nodes n USING ({KEY})"""

_VERDICT_OF_RULE = "CASE WHEN rule IN (1, 2) THEN 'PASS' WHEN rule = 3 THEN 'WARN' WHEN rule = 9 THEN 'ELSE' ELSE 'FAIL' END"

CHANGEFEED_CHECK_SQL = _with(FLEET_CLUSTERS, LATEST_CATALOG, CATALOG_STATE, JOB_SNAPSHOT, RECENT_JOBS, CF_METRICS,
                             CF_VERDICTS) + f"""
, v AS (SELECT *, {_VERDICT_OF_RULE} AS verdict FROM cf_verdicts),
per AS (
  SELECT {KEY}, bool_or(verdict = 'FAIL') AS failing,
         list_sort(coalesce(array_agg(verdict || ':' || CAST(job_id AS VARCHAR))
                            FILTER (WHERE verdict IN ('WARN', 'FAIL', 'ELSE')), [])) AS listed
  FROM v GROUP BY {KEY}
)
SELECT s.cluster_name, s.deployment_env, s.region, 'changefeed_health_check' AS check_type,
       CASE WHEN NOT s.readable THEN 'error' WHEN p.failing THEN 'fail' ELSE 'pass' END AS check_result,
       CASE WHEN s.readable THEN p.listed ELSE []::VARCHAR[] END AS details
FROM catalog_state s LEFT JOIN per p USING ({KEY})
WHERE NOT s.readable OR p.failing IS NOT NULL"""

MEMBER_HEALTH_CHECK_SQL = _with(FLEET_CLUSTERS, TAGGED_GROUPS, GROUP_MEMBERS) + f"""
, flags AS (
  SELECT {KEY}, 'unhealthy:' || instance_id AS d FROM group_members WHERE health_status <> 'Healthy'
  UNION
  SELECT {KEY}, 'standby:' || instance_id AS d FROM group_members WHERE lifecycle_state = 'Standby'
), per AS (SELECT {KEY}, list_sort(array_agg(d)) AS bad FROM flags GROUP BY {KEY})
SELECT c.cluster_name, c.deployment_env, c.region, 'asg_health_check' AS check_type,
       CASE WHEN p.bad IS NOT NULL THEN 'fail' ELSE 'pass' END AS check_result,
       coalesce(p.bad, []::VARCHAR[]) AS details
FROM fleet_clusters c LEFT JOIN per p USING ({KEY})"""

VOLUME_MISMATCH_CHECK_SQL = _with(FLEET_CLUSTERS, TAGGED_GROUPS, GROUP_MEMBERS) + f"""
, vols AS (
  SELECT {KEY}, instance_id, v.volume_id AS volume_id, v.size AS size, v.iops AS iops, v.throughput AS throughput
  FROM (SELECT {KEY}, instance_id, unnest(volumes) AS v
        FROM (SELECT DISTINCT {KEY}, instance_id FROM group_members)
        JOIN (SELECT DISTINCT ON (instance_id) instance_id, volumes FROM instances
              WHERE len(list_filter(tags, lambda t: t.key = 'db_cluster')) > 0) USING (instance_id))
  WHERE v.volume_type IN ('gp2', 'io1', 'io2', 'st1', 'sc1') AND v.size IS DISTINCT FROM 8
), ref AS (
  SELECT * FROM vols
  QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY instance_id, volume_id) = 1
), per AS (
  SELECT v.cluster_name, v.deployment_env, v.region,
         list_sort(coalesce(array_agg(v.volume_id) FILTER (
           WHERE v.size IS DISTINCT FROM r.size OR v.iops IS DISTINCT FROM r.iops
              OR v.throughput IS DISTINCT FROM r.throughput), [])) AS diff
  FROM vols v JOIN ref r USING ({KEY})
  GROUP BY v.cluster_name, v.deployment_env, v.region
)
SELECT c.cluster_name, c.deployment_env, c.region, 'volume_mismatch_health_check' AS check_type,
       CASE WHEN p.diff IS NULL THEN 'skipped' WHEN len(p.diff) > 0 THEN 'fail' ELSE 'pass' END AS check_result,
       coalesce(p.diff, []::VARCHAR[]) AS details
FROM fleet_clusters c LEFT JOIN per p USING ({KEY})"""

DESCRIPTOR_CHECK_SQL = f"""
WITH d AS (
  SELECT {KEY}, node_id, coalesce(contains(stdout, 'No problems found'), false) AS ok_line,
         coalesce(length(regexp_replace(stderr, '^\\s+|\\s+$', '', 'g')) > 0, false) AS has_err
  FROM text_captures WHERE source = 'diagnostics'
)
SELECT {KEY}, 'descriptor_check' AS check_type,
       CASE WHEN bool_or(ok_line) AND NOT bool_or(has_err) THEN 'pass' ELSE 'fail' END AS check_result,
       list_transform(list_sort(list_distinct(coalesce(array_agg(node_id) FILTER (WHERE has_err OR NOT ok_line), []))),
                      lambda x: CAST(x AS VARCHAR)) AS details
FROM d GROUP BY {KEY}"""

RECENT_JOBS_SQL = _with(JOB_SNAPSHOT, RECENT_JOBS) + "SELECT * FROM recent_jobs"

CHANGEFEED_METRICS_SQL = _with(JOB_SNAPSHOT, RECENT_JOBS, CF_METRICS) + "SELECT * FROM cf_metrics"

CHANGEFEED_VERDICTS_SQL = _with(JOB_SNAPSHOT, RECENT_JOBS, CF_METRICS, CF_VERDICTS) + f"""
SELECT *, {_VERDICT_OF_RULE} AS verdict FROM cf_verdicts"""

CHANGEFEED_ACTION_PLAN_SQL = _with(JOB_SNAPSHOT, RECENT_JOBS, REPAVES) + f"""
SELECT j.cluster_name, j.deployment_env, j.region, j.job_id, j.status, 'pause' AS action
FROM recent_jobs j JOIN running_repaves r USING ({KEY})
WHERE j.job_type = 'CHANGEFEED' AND len(r.old_instance_ids) > 0"""

JOB_TRANSITIONS_SQL = f"""
WITH polls AS (
  SELECT DISTINCT workflow_id, {KEY}, job_id, poll_goal AS goal, observed_at, status
  FROM job_status WHERE poll_goal IS NOT NULL
), t0 AS (SELECT run_id AS workflow_id, min(created_at) AS t0 FROM maintenance_runs GROUP BY run_id),
j AS (SELECT p.*, t0.t0 FROM polls p JOIN t0 USING (workflow_id)),
decided AS (
  SELECT workflow_id, {KEY}, job_id, goal, t0,
         min({{'observed_at': observed_at, 'status': status}}) FILTER (
           WHERE observed_at >= t0 AND observed_at <= t0 + INTERVAL 300 SECOND
             AND ((goal = 'pause' AND status NOT IN ('running', 'pause-requested'))
               OR (goal = 'resume' AND status IN ('running', 'failed', 'canceled')))) AS d
  FROM j GROUP BY workflow_id, {KEY}, job_id, goal, t0
)
SELECT workflow_id, {KEY}, job_id, goal, coalesce(d.status, 'timeout') AS outcome,
       CAST(CASE WHEN d IS NULL THEN 300 ELSE (epoch_us(d.observed_at) - epoch_us(t0)) / 1e6 END AS DOUBLE) AS elapsed_s
FROM decided"""

CAPACITY_PLAN_SQL = _with(REPAVES, TAGGED_GROUPS, GROUP_MEMBERS, SCAN_NODES) + f"""
, cur AS (SELECT {KEY}, count(DISTINCT instance_id) AS current FROM group_members GROUP BY {KEY}),
nodes AS (SELECT {KEY}, count(*) AS nodes FROM scan_nodes GROUP BY {KEY}),
base AS (
  SELECT r.cluster_name, r.deployment_env, r.region, len(r.old_instance_ids) AS old, r.requested_capacity AS request,
         coalesce(c.current, 0) AS current, coalesce(n.nodes, 0) AS nodes
  FROM running_repaves r LEFT JOIN cur c USING ({KEY}) LEFT JOIN nodes n USING ({KEY})
), sized AS (
  SELECT *, CASE WHEN request IS NULL THEN old ELSE current END AS initial,
            CASE WHEN request IS NULL THEN 2 * old ELSE request END AS desired
  FROM base
), acted AS (
  SELECT *, CASE WHEN nodes <> current THEN 'reject_count'
                 WHEN initial % 3 <> 0 OR desired % 3 <> 0 OR current % 3 <> 0 THEN 'reject_divisible'
                 WHEN desired < current THEN 'scale_in' WHEN desired = current THEN 'none' ELSE 'scale_out' END AS action
  FROM sized
)
SELECT {KEY}, CAST(initial AS INTEGER) AS initial, CAST(current AS INTEGER) AS current,
       CAST(desired AS INTEGER) AS desired, action,
       CAST(CASE WHEN action IN ('scale_in', 'scale_out') THEN abs(desired - current) ELSE 0 END AS INTEGER) AS delta,
       CAST(CASE WHEN action = 'scale_out' THEN abs(desired - current) // 3 ELSE 0 END AS INTEGER) AS waves,
       (action = 'scale_out' AND request IS NOT NULL) AS clears_old
FROM acted"""

MIN_CAPACITY_PLAN_SQL = _with(TAGGED_GROUPS) + f"""
SELECT {KEY}, group_name, min_size, desired_capacity,
       CAST(CASE WHEN min_size = desired_capacity AND min_size > 2 THEN min_size - 1 ELSE min_size END AS INTEGER)
         AS new_min,
       (min_size = desired_capacity AND min_size > 2) AS changed
FROM tagged_groups"""

GROUP_AZ_DISTRIBUTION_SQL = _with(TAGGED_GROUPS, GROUP_MEMBERS) + f"""
, z AS (SELECT group_name, availability_zone, count(*) AS n FROM group_members
        WHERE availability_zone IS NOT NULL GROUP BY group_name, availability_zone),
g AS (SELECT group_name, count(*) AS zone_count, min(n) AS lo, max(n) AS hi FROM z GROUP BY group_name)
SELECT t.cluster_name, t.deployment_env, t.region, t.group_name,
       CAST(coalesce(g.zone_count, 0) AS INTEGER) AS zone_count,
       (coalesce(g.zone_count, 0) = 3 AND g.lo = g.hi) AS balanced
FROM tagged_groups t LEFT JOIN g USING (group_name)"""

NODE_RANGE_TOTALS_SQL = _with(SCAN_NODES, STORE_METRICS) + f"""
SELECT {KEY}, node_id, count(*) AS store_count,
       CAST(coalesce(sum(replicas), 0) AS BIGINT) AS replicas,
       CAST(coalesce(sum(overreplicated), 0) AS BIGINT) AS overreplicated,
       CAST(coalesce(sum(unavailable), 0) AS BIGINT) AS unavailable,
       CAST(coalesce(sum(underreplicated), 0) AS BIGINT) AS underreplicated,
       CAST(coalesce(sum(applied_snapshots), 0) AS BIGINT) AS applied_snapshots
FROM store_metrics GROUP BY {KEY}, node_id"""

RANGE_HEALTH_SQL = _with(SCAN_NODES, STORE_METRICS) + f"""
SELECT {KEY}, count(DISTINCT node_id) AS node_count,
       CAST(coalesce(sum(replicas), 0) AS BIGINT) AS replicas,
       CAST(coalesce(sum(overreplicated), 0) AS BIGINT) AS overreplicated,
       CAST(coalesce(sum(unavailable), 0) AS BIGINT) AS unavailable,
       CAST(coalesce(sum(underreplicated), 0) AS BIGINT) AS underreplicated,
       coalesce(sum(overreplicated), 0) + coalesce(sum(unavailable), 0) + coalesce(sum(underreplicated), 0) > 0
         AS unhealthy
FROM store_metrics GROUP BY {KEY}"""

PREFLIGHT_GATE_SQL = _with(FLEET_CLUSTERS, JOB_SNAPSHOT, RECENT_JOBS, TAGGED_GROUPS, GROUP_MEMBERS, SCAN_NODES,
                           STORE_METRICS) + f"""
, jf AS (
  SELECT {KEY},
         bool_or(status = 'running' AND job_type = 'BACKUP') AS backup_running,
         bool_or(status = 'running' AND job_type = 'RESTORE') AS restore_running,
         bool_or(status = 'running' AND job_type = 'SCHEMA CHANGE') AS schema_change_running,
         bool_or(status = 'running' AND job_type = 'ROW LEVEL TTL') AS ttl_running,
         bool_or(job_type = 'CHANGEFEED' AND status = 'paused') AS paused_feed
  FROM recent_jobs GROUP BY {KEY}
), mf AS (
  SELECT {KEY}, bool_or(lifecycle_state IS DISTINCT FROM 'InService') AS member_not_in_service
  FROM group_members GROUP BY {KEY}
), rf AS (
  SELECT {KEY}, coalesce(sum(overreplicated), 0) + coalesce(sum(unavailable), 0)
                + coalesce(sum(underreplicated), 0) > 0 AS unhealthy_ranges
  FROM store_metrics GROUP BY {KEY}
), f AS (
  SELECT c.cluster_name, c.deployment_env, c.region,
         coalesce(backup_running, false) AS backup_running, coalesce(restore_running, false) AS restore_running,
         coalesce(schema_change_running, false) AS schema_change_running, coalesce(ttl_running, false) AS ttl_running,
         coalesce(member_not_in_service, false) AS member_not_in_service, coalesce(paused_feed, false) AS paused_feed,
         coalesce(unhealthy_ranges, false) AS unhealthy_ranges
  FROM fleet_clusters c LEFT JOIN jf USING ({KEY}) LEFT JOIN mf USING ({KEY}) LEFT JOIN rf USING ({KEY})
)
SELECT *, NOT (backup_running OR restore_running OR schema_change_running OR ttl_running OR member_not_in_service
               OR paused_feed OR unhealthy_ranges) AS ready
FROM f"""

CRON_TARGET_NODE_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES, REPAVES, GENERATIONS) + f"""
SELECT {KEY}, min(node_id) FILTER (WHERE generation = 'new') AS node_id
FROM generations GROUP BY {KEY} HAVING count(*) FILTER (WHERE generation = 'old') > 0"""

DECOMMISSION_BATCHES_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES, REPAVES, GENERATIONS,
                                 STORE_METRICS) + f"""
, old AS (
  SELECT g.cluster_name, g.deployment_env, g.region, g.node_id, n.server_version
  FROM generations g JOIN scan_nodes n USING ({KEY}, node_id) WHERE g.generation = 'old'
), host AS (SELECT {KEY}, max(node_id) AS host_node_id FROM old GROUP BY {KEY}),
rh AS (SELECT {KEY}, coalesce(sum(overreplicated), 0) + coalesce(sum(unavailable), 0)
                     + coalesce(sum(underreplicated), 0) > 0 AS unhealthy FROM store_metrics GROUP BY {KEY})
SELECT o.cluster_name, o.deployment_env, o.region, o.server_version AS major_version,
       list_sort(array_agg(o.node_id)) AS node_ids, h.host_node_id, coalesce(rh.unhealthy, false) AS blocked
FROM old o JOIN host h USING ({KEY}) LEFT JOIN rh USING ({KEY})
GROUP BY o.cluster_name, o.deployment_env, o.region, o.server_version, h.host_node_id, rh.unhealthy"""

SCALE_OUT_READINESS_SQL = _with(REPAVES, TAGGED_GROUPS, GROUP_MEMBERS, CLUSTER_MEMBERS) + f"""
, m AS (
  SELECT m.*, list_contains(r.old_instance_ids, m.instance_id) AS was_old
  FROM cluster_members m JOIN running_repaves r USING ({KEY})
), per AS (
  SELECT {KEY}, count(*) AS n_members,
         list_sort(coalesce(array_agg(instance_id) FILTER (WHERE NOT was_old), [])) AS new_ids,
         count(*) FILTER (WHERE NOT was_old AND lifecycle_state = 'InService') AS new_in_service
  FROM m GROUP BY {KEY}
)
SELECT r.cluster_name, r.deployment_env, r.region, coalesce(p.new_ids, []::VARCHAR[]) AS new_ids,
       CAST(coalesce(p.n_members, 0) - len(list_distinct(r.old_instance_ids)) AS INTEGER) AS growth,
       (coalesce(p.n_members, 0) - len(list_distinct(r.old_instance_ids)) > 0
        AND coalesce(p.new_in_service, 0) = coalesce(p.n_members, 0) - len(list_distinct(r.old_instance_ids))) AS ready
FROM running_repaves r LEFT JOIN per p USING ({KEY})"""

MUTE_RULE_PLAN_SQL = _with(REPAVES) + f"""
, kinds(kind, description) AS (VALUES ('node_count_down', 'Node count decreased'),
  ('node_count_up', 'Node count increased'), ('changefeed_stopped', 'Changefeed stopped'),
  ('under_replicated', 'Under-replicated ranges'), ('backup_failed', 'Backup failed'))
SELECT r.cluster_name, r.deployment_env, r.region, k.kind,
       replace(r.cluster_name, '_', '-') || '-' || r.deployment_env || '-' || replace(k.kind, '_', '-') AS slug,
       {AS_OF} AS starts_at, {AS_OF} + INTERVAL 1 HOUR AS ends_at,
       [{{'name': 'cluster', 'type': 'EXACT', 'value': r.cluster_name || '_' || r.deployment_env}},
        {{'name': 'description', 'type': 'EXACT', 'value': k.description}},
        {{'name': 'region', 'type': 'EXACT', 'value': r.region}}] AS matchers
FROM running_repaves r, kinds k"""

APPEND_CHECK_RESULTS_SQL = _with(CHECK_LOG) + f"""
SELECT {KEY}, account, workflow_id, check_type, exec_time, check_result, check_output FROM check_log"""

CHECK_RESULT_CONFLICTS_SQL = _with(CHECK_LOG) + f"""
SELECT r.cluster_name, r.deployment_env, r.region, r.account, r.workflow_id, r.check_type, r.attempt_seq,
       l.kept_seq AS kept_attempt_seq,
       (r.check_result IS NOT DISTINCT FROM l.check_result AND r.check_output IS NOT DISTINCT FROM l.check_output)
         AS same_result
FROM check_runs r JOIN check_log l USING ({KEY}, account, workflow_id, check_type)
WHERE r.status = 'Success' AND r.attempt_seq > l.kept_seq"""

WORKFLOW_RETRY_STATE_SQL = _with(RETRY_STATE) + "SELECT * FROM retry_state"

FAILED_CHECKS_SQL = _with(CHECK_LOG) + f"""
SELECT {KEY}, account, workflow_id, check_type, check_result, check_output, exec_time
FROM check_log WHERE workflow_id = 'hc-20261201-0030' AND check_result = 'fail'"""

EXPORT_FAILURES_CSV_SQL = _with(CHECK_LOG) + """
SELECT cluster_name, check_type, check_result, check_output
FROM check_log WHERE workflow_id = 'hc-20261201-0030' AND check_result = 'fail'"""

RECORD_WORKFLOW_START_SQL = _with(FLEET_CLUSTERS) + f"""
SELECT {KEY}, 'fleet-' || deployment_env AS account, 'hc-20261201-0300' AS workflow_id,
       'version_mismatch_check' AS check_type, {AS_OF} AS exec_time, 'InProgress' AS status, 0 AS retry_count
FROM fleet_clusters c
WHERE NOT EXISTS (SELECT 1 FROM check_runs r WHERE r.workflow_id = 'hc-20261201-0300'
                  AND r.cluster_name = c.cluster_name AND r.deployment_env = c.deployment_env
                  AND r.region = c.region AND r.account = 'fleet-' || c.deployment_env)"""

CHANGE_LOG_EVENTS_SQL = f"""
WITH runs AS (SELECT * FROM maintenance_runs WHERE operation_type = 'repave' AND deployment_env <> 'staging'),
first AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY created_at, {KEY}) = 1),
last AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id
         ORDER BY updated_at DESC NULLS LAST, created_at DESC) = 1)
SELECT run_id, {KEY}, 'start' AS event, epoch_ms(created_at) AS updated_at_ms,
       'Repave started for cluster ' || cluster_name AS message FROM first
UNION ALL
SELECT run_id, {KEY}, 'complete' AS event, epoch_ms(updated_at) AS updated_at_ms,
       'Repave completed for cluster ' || cluster_name AS message FROM last WHERE status = 'succeeded'"""

USER_LINES = r"""lines AS (
  SELECT source, object_key, deployment_env, region, CAST(pos AS INTEGER) AS line_no,
         regexp_replace(regexp_replace(raw, '\r$', ''), '^\s+|\s+$', '', 'g') AS line
  FROM (SELECT source, object_key, deployment_env, region,
               unnest(string_split(coalesce(stdout, ''), chr(10))) AS raw,
               generate_subscripts(string_split(coalesce(stdout, ''), chr(10)), 1) AS pos
        FROM text_captures WHERE source IN ('user_manifest', 'user_request'))
), parsed AS (
  SELECT *, string_split(line, ':') AS parts FROM lines WHERE line <> ''
), judged AS (
  SELECT *,
    CASE WHEN len(parts) <> 3 OR parts[1] = '' OR parts[2] = '' OR parts[3] = '' THEN 'format'
         WHEN parts[1] NOT IN ('app', 'dba', 'readonly', 'analytics_exporter', 'mode', 'ui') THEN 'unknown_type'
         WHEN source = 'user_request' AND NOT ends_with(object_key, '_' || parts[2] || '_' || parts[3])
           THEN 'key_mismatch' END AS reason
  FROM parsed
), valid AS (
  SELECT *, parts[1] AS user_type, parts[2] AS database_name, parts[3] AS role_name,
         CASE WHEN source = 'user_request'
              THEN substr(object_key, 1, length(object_key) - length('_' || parts[2] || '_' || parts[3]))
              ELSE object_key END AS cluster_name
  FROM judged WHERE reason IS NULL
), clash AS (
  SELECT cluster_name, deployment_env, region, role_name FROM valid
  GROUP BY cluster_name, deployment_env, region, role_name
  HAVING count(DISTINCT (user_type, database_name)) > 1
)"""

USER_REQUESTS_SQL = _with(USER_LINES) + f"""
SELECT {KEY}, user_type, database_name, role_name, m.object_key AS object_key, m.line_no AS line_no
FROM (SELECT {KEY}, user_type, database_name, role_name, min({{'object_key': object_key, 'line_no': line_no}}) AS m
      FROM valid v
      WHERE NOT EXISTS (SELECT 1 FROM clash c WHERE c.cluster_name = v.cluster_name
                        AND c.deployment_env = v.deployment_env AND c.region = v.region AND c.role_name = v.role_name)
      GROUP BY {KEY}, user_type, database_name, role_name)"""

USER_REQUEST_REJECTS_SQL = _with(USER_LINES) + """
SELECT object_key, deployment_env, region, line_no, line, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT object_key, deployment_env, region, line_no, line, 'conflict' AS reason
FROM valid v WHERE EXISTS (SELECT 1 FROM clash c WHERE c.cluster_name = v.cluster_name
                           AND c.deployment_env = v.deployment_env AND c.region = v.region
                           AND c.role_name = v.role_name)"""

MISSING_USERS = r"""requests AS (
  SELECT cluster_name, deployment_env, region, user_type, database_name, role_name
  FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM clash c WHERE c.cluster_name = v.cluster_name
                    AND c.deployment_env = v.deployment_env AND c.region = v.region AND c.role_name = v.role_name)
  GROUP BY ALL
), missing AS (
  SELECT r.cluster_name, r.deployment_env, r.region, 'fleet-' || r.deployment_env AS account, r.user_type,
         r.database_name, r.role_name,
         EXISTS (SELECT 1 FROM user_registry g WHERE g.cluster_name = r.cluster_name
                 AND g.deployment_env = r.deployment_env AND g.region = r.region
                 AND g.account = 'fleet-' || r.deployment_env AND g.role_name = r.role_name
                 AND g.database_name <> r.database_name) AS key_conflict
  FROM requests r
  WHERE NOT EXISTS (SELECT 1 FROM user_registry g WHERE g.cluster_name = r.cluster_name
                    AND g.deployment_env = r.deployment_env AND g.region = r.region
                    AND g.account = 'fleet-' || r.deployment_env AND g.role_name = r.role_name
                    AND g.database_name = r.database_name)
)"""

MISSING_USERS_SQL = _with(USER_LINES, MISSING_USERS) + "SELECT * FROM missing"

CREDENTIALS = r"""creds AS (
  SELECT credential_id,
         list_filter(tags, lambda t: t.key = 'db_cluster')[1].value AS cluster_name,
         list_filter(tags, lambda t: t.key = 'deployment_env')[1].value AS deployment_env,
         list_filter(tags, lambda t: t.key = 'client')[1].value AS role_name
  FROM credential_tags
  WHERE NOT contains(lower(description), 'deprecated')
    AND list_filter(tags, lambda t: t.key = 'cred_type')[1].value = 'user_cert'
), found AS (
  SELECT m.cluster_name, m.deployment_env, m.region, m.role_name, min(c.credential_id) AS credential_id
  FROM (SELECT DISTINCT cluster_name, deployment_env, region, role_name FROM missing
        WHERE user_type = 'readonly' AND NOT key_conflict) m
  LEFT JOIN creds c ON c.cluster_name = m.cluster_name AND c.deployment_env = m.deployment_env
                   AND c.role_name = m.role_name
  GROUP BY m.cluster_name, m.deployment_env, m.region, m.role_name
)"""

CREDENTIAL_LOOKUP_SQL = _with(USER_LINES, MISSING_USERS, CREDENTIALS) + """
SELECT cluster_name, deployment_env, region, role_name, credential_id,
       substr(credential_id, 1, length(credential_id) - 7) AS credential_link
FROM found"""

REGISTER_USERS_SQL = _with(USER_LINES, MISSING_USERS, CREDENTIALS) + f"""
SELECT {KEY}, account, database_name, role_name, certificate_path, created_at, updated_at, false AS is_new
FROM user_registry
UNION ALL
SELECT m.cluster_name, m.deployment_env, m.region, m.account, m.database_name, m.role_name,
       CASE WHEN m.user_type = 'readonly' AND f.credential_id IS NOT NULL
            THEN 'https://' || m.region || '.console.example.invalid/secrets/secret?name='
                 || substr(f.credential_id, 1, length(f.credential_id) - 7) || '&region=' || m.region END,
       {AS_OF}, {AS_OF}, true
FROM missing m LEFT JOIN found f USING ({KEY}, role_name)
WHERE NOT m.key_conflict"""

SUSTAINED_CPU_SQL = f"""
WITH clean AS (
  SELECT {KEY}, node_id, ts, max({{'received_at': received_at, 'value': value}}).value AS value
  FROM metric_samples WHERE metric = 'cpu_normalized' AND value IS NOT NULL
  GROUP BY {KEY}, node_id, ts
), clusters AS (SELECT DISTINCT {KEY} FROM clean),
steps AS (SELECT {AS_OF_EPOCH} - 10 * i AS s FROM range(0, 30) t(i)),
at_step AS (
  SELECT c.cluster_name, c.deployment_env, c.region, c.node_id, st.s,
         arg_max(c.value, c.ts) AS v
  FROM clean c JOIN steps st
    ON epoch_us(c.ts) <= st.s * 1000000 AND epoch_us(c.ts) >= (st.s - 299) * 1000000
  GROUP BY c.cluster_name, c.deployment_env, c.region, c.node_id, st.s
), per_step AS (SELECT {KEY}, s, avg(v) AS a FROM at_step GROUP BY {KEY}, s),
per AS (SELECT {KEY}, min(a) AS min_avg_cpu FROM per_step GROUP BY {KEY})
SELECT c.cluster_name, c.deployment_env, c.region, p.min_avg_cpu, coalesce(p.min_avg_cpu > 0.5, false) AS exceeded
FROM clusters c LEFT JOIN per p USING ({KEY})"""

RATE_THROTTLE_PLAN_SQL = f"""
WITH s AS ({SCAN_SETTINGS_SQL}),
r AS (
  SELECT {KEY},
         max(value_mib) FILTER (WHERE variable = 'kv.snapshot_rebalance.max_rate') AS rebalance_mib,
         max(value_mib) FILTER (WHERE variable = 'kv.snapshot_recovery.max_rate') AS recovery_mib
  FROM s GROUP BY {KEY}
)
SELECT {KEY}, rebalance_mib, recovery_mib,
       CASE WHEN rebalance_mib = recovery_mib THEN 'halve' ELSE 'mismatch' END AS action,
       CASE WHEN rebalance_mib = recovery_mib THEN CAST(floor(rebalance_mib / 2) AS BIGINT) END AS new_rate_mib
FROM r WHERE rebalance_mib IS NOT NULL AND recovery_mib IS NOT NULL"""

UPGRADE_PLAN_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES) + f"""
, runs AS (
  SELECT run_id, {KEY}, status, regexp_replace(trim(target_version), '^V', 'v') AS target_version
  FROM maintenance_runs WHERE operation_type = 'upgrade'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY updated_at DESC NULLS LAST, created_at DESC) = 1
), inst AS (
  SELECT n.cluster_name, n.deployment_env, n.region, n.node_id,
         min({{'instance_id': l.instance_id, 'instance_type': l.instance_type}}).instance_type AS instance_type
  FROM scan_nodes n JOIN live_instances l
    ON l.cluster_name = n.cluster_name AND l.deployment_env = n.deployment_env AND l.region = n.region
   AND l.private_ip = n.host
  GROUP BY n.cluster_name, n.deployment_env, n.region, n.node_id
)
SELECT r.cluster_name, r.deployment_env, r.region, r.run_id,
       CAST(row_number() OVER (PARTITION BY r.run_id ORDER BY n.node_id) AS INTEGER) AS step, n.node_id,
       CASE WHEN i.instance_type IS NULL THEN NULL
            WHEN contains(i.instance_type, 'm6i.') OR contains(i.instance_type, 'm5.')
                 OR contains(i.instance_type, 'r5.') THEN 'amd64' ELSE 'arm64' END AS arch,
       r.target_version, n.build_tag IS DISTINCT FROM r.target_version AS needs_upgrade
FROM runs r JOIN scan_nodes n USING ({KEY}) LEFT JOIN inst i USING ({KEY}, node_id)
WHERE r.status = 'running'"""

MEMBER_BATCHES_SQL = _with(REPAVES, TAGGED_GROUPS, GROUP_MEMBERS) + f"""
, picked AS (
  SELECT DISTINCT m.cluster_name, m.deployment_env, m.region, m.instance_id
  FROM group_members m JOIN running_repaves r USING ({KEY}) WHERE m.lifecycle_state = 'Standby'
), b AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY {KEY} ORDER BY instance_id) - 1) // 3 + 1 AS INTEGER) AS batch
  FROM picked
)
SELECT {KEY}, 'standby' AS phase, batch, list_sort(array_agg(instance_id)) AS instance_ids
FROM b GROUP BY {KEY}, batch"""

LB_REFRESH_PLAN_SQL = _with(REPAVES, TAGGED_GROUPS, GROUP_MEMBERS, LB_MEMBERS) + f"""
, runs AS (SELECT * FROM running_repaves WHERE deployment_env <> 'staging'),
members AS (SELECT DISTINCT m.cluster_name, m.deployment_env, m.region, m.instance_id
            FROM group_members m JOIN runs USING ({KEY})),
present AS (SELECT DISTINCT l.cluster_name, l.deployment_env, l.region, l.instance_id
            FROM lb_members l JOIN runs USING ({KEY}) WHERE l.instance_id IS NOT NULL),
new AS (
  SELECT m.* FROM members m JOIN runs r USING ({KEY})
  WHERE NOT list_contains(r.old_instance_ids, m.instance_id)
    AND NOT EXISTS (SELECT 1 FROM present p WHERE p.cluster_name = m.cluster_name
                    AND p.deployment_env = m.deployment_env AND p.region = m.region AND p.instance_id = m.instance_id)
), conv AS (SELECT DISTINCT {KEY}, CAST(NULL AS BOOLEAN) AS converged FROM new)
SELECT n.cluster_name, n.deployment_env, n.region, n.instance_id, 'register' AS action, c.converged
FROM new n JOIN conv c USING ({KEY})
UNION ALL
SELECT p.cluster_name, p.deployment_env, p.region, p.instance_id, 'deregister' AS action, c.converged
FROM present p JOIN conv c USING ({KEY})"""

MUTE_RULE_MAINTENANCE_SQL = _with(REPAVES) + f"""
, planned AS (
  SELECT DISTINCT replace(r.cluster_name, '_', '-') || '-' || r.deployment_env || '-' || replace(k.kind, '_', '-')
           AS slug
  FROM running_repaves r,
       (VALUES ('node_count_down'), ('node_count_up'), ('changefeed_stopped'), ('under_replicated'),
               ('backup_failed')) k(kind)
)
SELECT m.slug, m.name,
       CASE WHEN p.slug IS NOT NULL THEN coalesce(m.comment, '') ELSE m.comment END AS comment,
       m.starts_at,
       CASE WHEN p.slug IS NOT NULL THEN {AS_OF} + INTERVAL 1 HOUR ELSE m.ends_at END AS ends_at,
       m.ends_at < {AS_OF} AS expired, p.slug IS NOT NULL AS changed
FROM mute_rules m LEFT JOIN planned p USING (slug)"""

PENDING_CHECKS_SQL = _with(FLEET_CLUSTERS) + f"""
, runs AS (SELECT * FROM check_runs WHERE workflow_id = 'hc-20261201-0030'),
{RETRY_STATE.replace('FROM check_runs', 'FROM runs')},
last AS (
  SELECT * FROM retry_state
  QUALIFY row_number() OVER (PARTITION BY workflow_id, {KEY}, account ORDER BY attempt_seq DESC) = 1
), orders(check_type, position) AS (VALUES ('version_mismatch_check', 1), ('ptr_health_check', 2),
  ('etl_health_check', 3), ('az_health_check', 4), ('zone_config_health_check', 5), ('backup_health_check', 6),
  ('orphan_health_check', 7), ('changefeed_health_check', 8), ('asg_health_check', 9)),
due AS (
  SELECT l.cluster_name, l.deployment_env, l.region, l.account,
         CASE WHEN l.status = 'Success' THEN o.position + 1 WHEN l.status = 'Failure' THEN o.position ELSE 10 END
           AS first_due
  FROM last l LEFT JOIN orders o USING (check_type)
  UNION ALL
  SELECT cluster_name, deployment_env, region, 'fleet-' || deployment_env, 1
  FROM fleet_clusters c
  WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.cluster_name = c.cluster_name
                    AND r.deployment_env = c.deployment_env AND r.region = c.region)
)
SELECT d.cluster_name, d.deployment_env, d.region, d.account, 'hc-20261201-0030' AS workflow_id,
       o.check_type, CAST(o.position AS INTEGER) AS position
FROM due d JOIN orders o ON o.position >= d.first_due"""


_REPORT_PARTS = ("VERSION_CHECK_SQL", "PROTECTED_TIMESTAMP_CHECK_SQL", "LB_HEALTH_CHECK_SQL", "AZ_BALANCE_CHECK_SQL",
                 "ZONE_CONFIG_CHECK_SQL", "BACKUP_SCHEDULE_CHECK_SQL", "ORPHAN_CHECK_SQL", "CHANGEFEED_CHECK_SQL",
                 "MEMBER_HEALTH_CHECK_SQL")

FLEET_HEALTH_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT {KEY}, CAST({i} AS INTEGER) AS position, check_type, check_result, details FROM ({globals()[n]})"
    for i, n in enumerate(_REPORT_PARTS, start=1))

HEALTH_CHECK_WORKFLOW_SQL = f"""
SELECT {KEY}, 'fleet-' || deployment_env AS account, 'hc-20261201-0300' AS workflow_id, check_type,
       {AS_OF} AS exec_time, check_result, CAST(to_json({{'details': details}}) AS VARCHAR) AS check_output
FROM ({FLEET_HEALTH_REPORT_SQL})"""

DISCOVER_NODES_SQL = _with(SCAN_NODES, GOOD_CATALOG) + f"""
, aged AS (
  SELECT *, greatest(0, CAST(round_even((CAST({AS_OF_EPOCH} AS BIGINT) * 1000000 - epoch_us(updated_at) - 3000000) / 1e6 / 10, 0)
                             AS BIGINT)) AS age
  FROM scan_nodes
), fresh AS (
  SELECT * FROM aged QUALIFY age = min(age) OVER (PARTITION BY {KEY})
), ex AS (
  SELECT {KEY}, e FROM (SELECT {KEY}, unnest(exclusions) AS e FROM good_catalog) WHERE e.is_valid
), by_node AS (SELECT DISTINCT {KEY}, unnest(e.nodes) AS node_id FROM ex),
by_zone AS (SELECT DISTINCT {KEY}, unnest(e.azs) AS availability_zone FROM ex)
SELECT f.cluster_name, f.deployment_env, f.region, f.node_id, f.age, f.host AS ip_address,
       CAST(f.port AS VARCHAR) AS port, f.availability_zone,
       (EXISTS (SELECT 1 FROM by_node b WHERE b.cluster_name = f.cluster_name AND b.deployment_env = f.deployment_env
                AND b.region = f.region AND b.node_id = f.node_id)
        OR EXISTS (SELECT 1 FROM by_zone z WHERE z.cluster_name = f.cluster_name
                   AND z.deployment_env = f.deployment_env AND z.region = f.region
                   AND z.availability_zone = f.availability_zone)) AS excluded
FROM fresh f"""

_OUTCOME = """
SELECT {key},
       CASE WHEN min(minute) FILTER (WHERE len(pending) = 0 AND {done}) IS NOT NULL THEN '{name}' ELSE 'timeout' END
         AS outcome,
       coalesce(min(minute) FILTER (WHERE len(pending) = 0 AND {done}), max(minute)) AS poll_minute,
       CASE WHEN min(minute) FILTER (WHERE len(pending) = 0 AND {done}) IS NOT NULL THEN []::BIGINT[]
            ELSE list_sort(arg_max(pending, minute)) END AS pending
FROM {table} GROUP BY {key}"""

CONNECTION_DRAIN_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES, REPAVES, GENERATIONS) + f"""
, olds AS (SELECT {KEY}, node_id FROM generations WHERE generation = 'old'),
sets AS (SELECT {KEY}, list_sort(array_agg(node_id)) AS ids FROM olds GROUP BY {KEY}),
rows AS (
  SELECT DISTINCT ns.cluster_name, ns.deployment_env, ns.region, ns.node_id, ns.observed_at, ns.sql_conns,
         date_trunc('minute', ns.observed_at) AS minute
  FROM node_status ns JOIN sets USING ({KEY}) WHERE ns.observed_at <= {AS_OF}
), win AS (
  SELECT * FROM rows QUALIFY minute < min(minute) OVER (PARTITION BY {KEY}) + INTERVAL 60 MINUTE
), minutes AS (SELECT DISTINCT {KEY}, minute FROM win),
ok AS (
  SELECT w.cluster_name, w.deployment_env, w.region, w.minute, array_agg(DISTINCT w.node_id) AS ok_ids
  FROM win w JOIN olds o USING ({KEY}, node_id)
  WHERE w.sql_conns IS NOT NULL AND w.sql_conns <= 1
  GROUP BY w.cluster_name, w.deployment_env, w.region, w.minute
), per_minute AS (
  SELECT m.cluster_name, m.deployment_env, m.region, m.minute,
         list_filter(s.ids, lambda x: NOT list_contains(coalesce(ok.ok_ids, []::BIGINT[]), x)) AS pending
  FROM minutes m JOIN sets s USING ({KEY}) LEFT JOIN ok USING ({KEY}, minute)
)""" + _OUTCOME.format(key=KEY, done="true", name="drained", table="per_minute")

HYDRATION_PROGRESS_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES, REPAVES, GENERATIONS) + f"""
, news AS (SELECT {KEY}, node_id FROM generations WHERE generation = 'new'),
sets AS (SELECT {KEY}, list_sort(array_agg(node_id)) AS ids FROM news GROUP BY {KEY}),
polls AS (
  SELECT DISTINCT ON (ns.cluster_name, ns.deployment_env, ns.region, ns.node_id, ns.observed_at)
         ns.cluster_name, ns.deployment_env, ns.region, ns.node_id, ns.observed_at,
         coalesce(list_sum(list_transform(ns.stores, lambda s: coalesce(
           map_extract_value(s.metrics, 'range.snapshots.applied-initial'), 0.0))), 0.0) AS counter
  FROM node_status ns JOIN sets USING ({KEY}) WHERE ns.observed_at <= {AS_OF}
), quiet AS (
  SELECT *, (counter - coalesce(lag(counter) OVER (PARTITION BY {KEY}, node_id ORDER BY observed_at), 0.0)) / 60
            < 0.75 AS is_quiet,
         date_trunc('minute', observed_at) AS minute
  FROM polls
), win AS (
  SELECT * FROM quiet
), minutes AS (SELECT DISTINCT {KEY}, minute FROM win),
q AS (
  SELECT {KEY}, minute, array_agg(DISTINCT node_id) AS quiet_ids FROM win WHERE is_quiet
  GROUP BY {KEY}, minute
), pm AS (
  SELECT m.cluster_name, m.deployment_env, m.region, m.minute,
         list_filter(s.ids, lambda x: NOT list_contains(coalesce(q.quiet_ids, []::BIGINT[]), x)) AS pending
  FROM minutes m JOIN sets s USING ({KEY}) LEFT JOIN q USING ({KEY}, minute)
), per_minute AS (
  SELECT *, coalesce(lag(len(pending) = 0) OVER (PARTITION BY {KEY} ORDER BY minute), false) AS prev_quiet
  FROM pm
)""" + _OUTCOME.format(key=KEY, done="prev_quiet", name="done", table="per_minute")

SCALE_IN_SELECTION_SQL = CAPACITY_PLAN_SQL.replace("WITH ", "WITH " + TAGGED_INSTANCES + ",\n", 1).replace("\nSELECT {KEY}".replace("{KEY}", KEY), ", plan AS (\nSELECT " + KEY, 1) + f""")
, cand AS (
  SELECT m.cluster_name, m.deployment_env, m.region, m.instance_id, m.availability_zone, p.delta AS n,
         i.launch_time,
         CASE m.availability_zone WHEN m.region || 'a' THEN 0 WHEN m.region || 'b' THEN 1
                                  WHEN m.region || 'c' THEN 2 END AS zone_index
  FROM (SELECT {KEY}, instance_id, s.availability_zone AS availability_zone
        FROM (SELECT {KEY}, instance_id, min({{'availability_zone': availability_zone, 'health_status': health_status,
                                             'lifecycle_state': lifecycle_state}}) AS s
              FROM group_members GROUP BY {KEY}, instance_id)) m
  JOIN plan p USING ({KEY})
  LEFT JOIN tagged_instances i USING ({KEY}, instance_id)
  WHERE p.action = 'scale_in' AND p.delta > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {KEY}, availability_zone
                               ORDER BY launch_time ASC NULLS LAST, instance_id) AS zone_rank
  FROM cand WHERE zone_index IS NOT NULL
)
SELECT {KEY}, instance_id, availability_zone, CAST(zone_rank AS INTEGER) AS zone_rank
FROM ranked WHERE zone_rank <= n // 3 + CASE WHEN zone_index < n % 3 THEN 1 ELSE 0 END"""

COORDINATOR_PLAN_SQL = _with(JOB_SNAPSHOT, RECENT_JOBS, REPAVES, TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES,
                             GENERATIONS) + f"""
, moves AS (
  SELECT j.cluster_name, j.deployment_env, j.region, j.job_id, j.coordinator_id,
         row_number() OVER (PARTITION BY j.cluster_name, j.deployment_env, j.region ORDER BY j.job_id) AS r
  FROM recent_jobs j JOIN running_repaves rr USING ({KEY})
  WHERE j.job_type = 'CHANGEFEED' AND len(rr.old_instance_ids) > 0 AND j.status NOT IN ('failed', 'canceled')
), new AS (
  SELECT {KEY}, node_id, row_number() OVER (PARTITION BY {KEY} ORDER BY node_id) - 1 AS slot,
         count(*) OVER (PARTITION BY {KEY}) AS n
  FROM generations WHERE generation = 'new'
), n_new AS (SELECT DISTINCT {KEY}, n FROM new)
SELECT m.cluster_name, m.deployment_env, m.region, m.job_id, m.coordinator_id, t.node_id AS target_node,
       EXISTS (SELECT 1 FROM generations g WHERE g.cluster_name = m.cluster_name
               AND g.deployment_env = m.deployment_env AND g.region = m.region AND g.generation = 'old'
               AND g.node_id = m.coordinator_id) AS on_old_node
FROM moves m LEFT JOIN n_new c USING ({KEY})
LEFT JOIN new t ON t.cluster_name = m.cluster_name AND t.deployment_env = m.deployment_env
 AND t.region = m.region AND t.slot = (m.r - 1) % c.n"""

SAVED_FEEDS = f"""starts AS (
  SELECT run_id AS workflow_id, {KEY}, created_at AS t FROM maintenance_runs WHERE operation_type = 'repave'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY created_at, {KEY}) = 1
), at_start AS (
  SELECT s.workflow_id, j.cluster_name, j.deployment_env, j.region, j.job_id, j.job_type, j.status
  FROM starts s JOIN job_status j USING ({KEY})
  WHERE j.observed_at <= s.t
  QUALIFY row_number() OVER (PARTITION BY s.workflow_id, j.cluster_name, j.deployment_env, j.region, j.job_id
                             ORDER BY j.observed_at DESC, (j.poll_goal IS NOT NULL) DESC, j.status DESC) = 1
), saved AS (
  SELECT * FROM at_start WHERE job_type = 'CHANGEFEED' AND status NOT IN ('failed', 'canceled')
)"""

CHANGEFEED_DRIFT_SQL = _with(JOB_SNAPSHOT, SAVED_FEEDS) + f"""
, drifted AS (
  SELECT s.workflow_id, s.cluster_name, s.deployment_env, s.region, s.job_id, s.status AS saved_status,
         c.status AS current_status,
         CASE WHEN c.status = 'failed' THEN 'failed' WHEN c.status = 'canceled' THEN 'unexpected'
              WHEN s.status = 'running' AND c.status = 'paused' THEN 'paused' END AS drift
  FROM saved s JOIN job_snapshot c USING ({KEY}, job_id)
)
SELECT *, CASE min(CASE drift WHEN 'failed' THEN 0 WHEN 'paused' THEN 1 ELSE 2 END)
                 OVER (PARTITION BY workflow_id, {KEY})
            WHEN 0 THEN 'failed' WHEN 1 THEN 'paused' ELSE 'unexpected' END AS gate
FROM drifted WHERE drift IS NOT NULL"""

UPSERT_INSTANCE_SNAPSHOT_SQL = _with(REPAVES, TAGGED_GROUPS, GROUP_MEMBERS) + f"""
SELECT r.cluster_name, r.deployment_env, r.region,
       coalesce((SELECT list_sort(array_agg(DISTINCT m.instance_id)) FROM group_members m
                 WHERE m.cluster_name = r.cluster_name AND m.deployment_env = r.deployment_env
                   AND m.region = r.region), []::VARCHAR[]) AS instance_ids,
       'members' AS origin
FROM running_repaves r
UNION ALL
SELECT {KEY}, old_instance_ids AS instance_ids, 'saved' AS origin FROM repaves WHERE status <> 'running'"""


def _policy_values() -> str:
    from fleetlens.operators.access import policy_rows

    return ", ".join(f"('{t}', '{s}', '{p}', {str(d).lower()})" for t, s, p, d in policy_rows())


POLICY = f"policy(user_type, scope, privilege, is_default) AS (VALUES {_policy_values()})"

ROLE_GRANTS_SQL = _with(USER_LINES, MISSING_USERS, POLICY) + """
SELECT m.cluster_name, m.deployment_env, m.region, m.role_name, m.database_name, m.user_type, p.scope, p.privilege,
       p.is_default,
       (m.user_type = 'readonly' AND p.privilege IN ('INSERT', 'UPDATE', 'DELETE', 'CREATE', 'DROP', 'ALL'))
         AS write_on_readonly
FROM missing m JOIN (SELECT DISTINCT * FROM policy) p USING (user_type)
WHERE NOT m.key_conflict"""

USER_PROVISIONING_SQL = _with(USER_LINES, MISSING_USERS, CREDENTIALS, POLICY) + f"""
SELECT m.cluster_name, m.deployment_env, m.region, m.account, m.database_name, m.role_name, m.user_type,
       CASE WHEN m.user_type = 'readonly' AND f.credential_id IS NOT NULL
            THEN 'https://' || m.region || '.console.example.invalid/secrets/secret?name='
                 || substr(f.credential_id, 1, length(f.credential_id) - 7) || '&region=' || m.region END
         AS certificate_path,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM policy) p WHERE p.user_type = m.user_type) AS grant_count
FROM missing m LEFT JOIN found f USING ({KEY}, role_name)
WHERE NOT m.key_conflict"""


HEALTH_CHECK_RESUME_SQL = f"""
SELECT d.cluster_name, d.deployment_env, d.region, d.account, d.workflow_id, d.check_type, d.position,
       r.check_result, r.details
FROM ({PENDING_CHECKS_SQL}) d JOIN ({FLEET_HEALTH_REPORT_SQL}) r USING ({KEY}, check_type)"""


def _at(sql: str, epoch: int) -> str:
    """``sql`` evaluated at another time than the default."""
    import datetime as dt

    stamp = dt.datetime.fromtimestamp(epoch, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return sql.replace(AS_OF, f"TIMESTAMPTZ '{stamp}+00'").replace(str(AS_OF_EPOCH), str(epoch))


CPU_THROTTLE_DECISION_SQL = f"""
WITH now AS ({_at(SUSTAINED_CPU_SQL, AS_OF_EPOCH - 300)}),
after AS ({SUSTAINED_CPU_SQL}),
plan AS ({_at(RATE_THROTTLE_PLAN_SQL, AS_OF_EPOCH - 300)}),
j AS (
  SELECT n.cluster_name, n.deployment_env, n.region, n.exceeded, a.exceeded AS exceeded_after, p.rebalance_mib,
         p.action AS plan_action, p.new_rate_mib AS plan_rate
  FROM now n LEFT JOIN after a USING ({KEY}) LEFT JOIN plan p USING ({KEY})
), d AS (
  SELECT *, CASE WHEN NOT exceeded THEN 'none'
                 WHEN plan_action IS NULL OR plan_action = 'mismatch' OR rebalance_mib <= 8 THEN 'alert'
                 ELSE 'throttle' END AS action
  FROM j
)
SELECT {KEY}, exceeded, rebalance_mib, action, CASE WHEN action = 'throttle' THEN plan_rate END AS new_rate_mib,
       CASE WHEN action = 'alert' THEN true WHEN action = 'throttle' THEN coalesce(exceeded_after, false)
            ELSE false END AS alert
FROM d"""

CRON_MERGE_PLAN_SQL = _with(TAGGED_INSTANCES, LIVE_INSTANCES, SCAN_NODES, REPAVES, GENERATIONS) + f"""
, targets AS (
  SELECT {KEY}, min(node_id) FILTER (WHERE generation = 'new') AS target_node
  FROM generations GROUP BY {KEY} HAVING count(*) FILTER (WHERE generation = 'old') > 0
), caps AS (
  SELECT {KEY}, node_id, source, stdout, stderr FROM text_captures
  WHERE source IN ('crontab', 'scripts') AND node_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {KEY}, node_id, source ORDER BY captured_at DESC, capture_id DESC) = 1
), usable AS (
  SELECT * FROM caps WHERE stdout IS NOT NULL AND coalesce(length(stderr), 0) = 0
), lines AS (
  SELECT {KEY}, node_id, CASE WHEN source = 'crontab' THEN 'cron' ELSE 'script' END AS kind,
         CASE WHEN source = 'crontab' THEN regexp_replace(raw, '\\s+$', '')
              ELSE regexp_replace(raw, '^\\s+|\\s+$', '', 'g') END AS item
  FROM (SELECT {KEY}, node_id, source, unnest(string_split(stdout, chr(10))) AS raw FROM usable)
), items AS (
  SELECT * FROM lines
  WHERE (kind = 'cron' AND item <> '' AND NOT regexp_matches(item, '^\\s*#'))
     OR (kind = 'script' AND contains(item, '.sh'))
), old_items AS (
  SELECT DISTINCT i.cluster_name, i.deployment_env, i.region, i.kind, i.item
  FROM items i JOIN generations g USING ({KEY}, node_id) WHERE g.generation = 'old'
), have AS (
  SELECT DISTINCT i.cluster_name, i.deployment_env, i.region, i.kind, i.item
  FROM items i JOIN targets t ON t.cluster_name = i.cluster_name AND t.deployment_env = i.deployment_env
   AND t.region = i.region AND t.target_node = i.node_id
)
SELECT o.cluster_name, o.deployment_env, o.region, t.target_node, o.kind, o.item
FROM old_items o JOIN targets t USING ({KEY})
WHERE t.target_node IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM have h WHERE h.cluster_name = o.cluster_name AND h.deployment_env = o.deployment_env
                  AND h.region = o.region AND h.kind = o.kind AND h.item = o.item)"""

REPAVE_RETIRE_SQL = _with(REPAVES, TAGGED_INSTANCES, LIVE_INSTANCES) + f"""
, drain AS ({CONNECTION_DRAIN_SQL}),
batches AS (SELECT {KEY}, count(*) AS n, bool_or(blocked) AS blocked FROM ({DECOMMISSION_BATCHES_SQL}) GROUP BY {KEY}),
drift AS (SELECT DISTINCT workflow_id AS run_id, {KEY}, gate FROM ({CHANGEFEED_DRIFT_SQL})),
term AS (
  SELECT o.cluster_name, o.deployment_env, o.region, list_sort(array_agg(DISTINCT o.instance_id)) AS ids
  FROM (SELECT {KEY}, unnest(old_instance_ids) AS instance_id FROM running_repaves) o
  JOIN live_instances l USING ({KEY}, instance_id)
  GROUP BY o.cluster_name, o.deployment_env, o.region
)
SELECT r.cluster_name, r.deployment_env, r.region, d.outcome AS drain_outcome,
       CAST(coalesce(b.n, 0) AS INTEGER) AS batch_count, coalesce(b.blocked, false) AS blocked,
       x.gate AS drift_gate, coalesce(t.ids, []::VARCHAR[]) AS terminate_ids
FROM running_repaves r LEFT JOIN drain d USING ({KEY}) LEFT JOIN batches b USING ({KEY})
LEFT JOIN drift x ON x.run_id = r.run_id AND x.cluster_name = r.cluster_name
 AND x.deployment_env = r.deployment_env AND x.region = r.region
LEFT JOIN term t USING ({KEY})"""


REPAVE_PRECHECK_SQL = _with(REPAVES, SAVED_FEEDS) + f"""
, gate AS ({PREFLIGHT_GATE_SQL}),
feeds AS (SELECT workflow_id, count(*) AS n FROM saved GROUP BY workflow_id),
snap AS ({UPSERT_INSTANCE_SNAPSHOT_SQL}),
mutes AS (SELECT {KEY}, list_sort(array_agg(slug)) AS slugs FROM ({MUTE_RULE_PLAN_SQL}) GROUP BY {KEY})
SELECT r.cluster_name, r.deployment_env, r.region, r.run_id, g.ready,
       list_sort(list_filter([CASE WHEN g.backup_running THEN 'backup_running' END,
                              CASE WHEN g.restore_running THEN 'restore_running' END,
                              CASE WHEN g.schema_change_running THEN 'schema_change_running' END,
                              CASE WHEN g.ttl_running THEN 'ttl_running' END,
                              CASE WHEN g.member_not_in_service THEN 'member_not_in_service' END,
                              CASE WHEN g.paused_feed THEN 'paused_feed' END,
                              CASE WHEN g.unhealthy_ranges THEN 'unhealthy_ranges' END], lambda x: x IS NOT NULL))
         AS blockers,
       CAST(CASE WHEN g.ready THEN coalesce(f.n, 0) ELSE 0 END AS INTEGER) AS saved_feeds,
       CAST(coalesce(len(sn.instance_ids), 0) AS INTEGER) AS old_instance_count,
       coalesce(m.slugs, []::VARCHAR[]) AS mute_slugs
FROM running_repaves r LEFT JOIN gate g USING ({KEY}) LEFT JOIN feeds f ON f.workflow_id = r.run_id
LEFT JOIN snap sn USING ({KEY}) LEFT JOIN mutes m USING ({KEY})"""

REPAVE_CAPACITY_CHANGE_SQL = _with(REPAVES) + f"""
, plan AS ({CAPACITY_PLAN_SQL}),
removals AS (SELECT {KEY}, list_sort(array_agg(instance_id)) AS ids FROM ({SCALE_IN_SELECTION_SQL}) GROUP BY {KEY}),
ready AS ({SCALE_OUT_READINESS_SQL}),
hydration AS ({HYDRATION_PROGRESS_SQL}),
balanced AS (SELECT {KEY}, bool_and(balanced) AS balanced FROM ({GROUP_AZ_DISTRIBUTION_SQL}) GROUP BY {KEY})
SELECT p.cluster_name, p.deployment_env, p.region, p.action, p.delta, p.waves,
       CASE WHEN p.action = 'scale_in' THEN coalesce(x.ids, []::VARCHAR[]) ELSE []::VARCHAR[] END AS scale_in_ids,
       r.ready, h.outcome AS hydration, coalesce(b.balanced, false) AS balanced
FROM plan p LEFT JOIN removals x USING ({KEY}) LEFT JOIN ready r USING ({KEY})
LEFT JOIN hydration h USING ({KEY}) LEFT JOIN balanced b USING ({KEY})"""

REPAVE_CUTOVER_SQL = f"""
SELECT {KEY}, 'standby' AS kind, CAST(batch AS VARCHAR) AS subject, instance_ids AS items FROM ({MEMBER_BATCHES_SQL})
UNION ALL
SELECT {KEY}, 'balancer', action, [instance_id] FROM ({LB_REFRESH_PLAN_SQL})
UNION ALL
SELECT {KEY}, 'cron', kind, [item] FROM ({CRON_MERGE_PLAN_SQL})
UNION ALL
SELECT {KEY}, 'coordinator', CAST(job_id AS VARCHAR),
       CASE WHEN target_node IS NULL THEN []::VARCHAR[] ELSE [CAST(target_node AS VARCHAR)] END
FROM ({COORDINATOR_PLAN_SQL})"""

UPSERT_CHANGEFEED_SNAPSHOT_SQL = f"""
WITH starts AS (
  SELECT run_id AS workflow_id, {KEY}, created_at AS t FROM maintenance_runs WHERE operation_type = 'repave'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY created_at, {KEY}) = 1
), at_start AS (
  SELECT s.workflow_id, s.t, j.*
  FROM starts s JOIN job_status j USING ({KEY})
  WHERE j.observed_at <= s.t
  QUALIFY row_number() OVER (PARTITION BY s.workflow_id, j.cluster_name, j.deployment_env, j.region, j.job_id
                             ORDER BY j.observed_at DESC, (j.poll_goal IS NOT NULL) DESC, j.status DESC) = 1
)
SELECT workflow_id, {KEY}, job_id, description, error, status, running_status,
       -- seconds rounded half up to 10 decimals, then read as a double (as a decimal division does)
       CAST(CAST(hw10 // 10000000000 AS VARCHAR) || '.' || lpad(CAST(hw10 % 10000000000 AS VARCHAR), 10, '0')
            AS DOUBLE) AS high_water_timestamp,
       CAST((CAST(floor(high_water_timestamp) AS HUGEINT) + 500000000) // 1000000000
            - (epoch_us(t) + 500000) // 1000000 AS INTEGER) AS latency,
       CAST((epoch_us(finished) + 500000) // 1000000 - (epoch_us(t) + 500000) // 1000000 AS INTEGER)
         AS finished_ago_seconds,
       coalesce(contains(description, 'initial_scan = ''only'''), false) AS is_initial_scan_only
FROM (SELECT *, (CAST(floor(high_water_timestamp) AS HUGEINT) * 10000000000
                 + CAST((high_water_timestamp - floor(high_water_timestamp)) * 10000000000 AS HUGEINT)
                 + 500000000) // 1000000000 AS hw10
      FROM at_start)
WHERE job_type = 'CHANGEFEED' AND status NOT IN ('failed', 'canceled')"""


WORKFLOW_EVENTS_SQL = f"""
WITH observed AS (
  SELECT {KEY}, 'drain ' || outcome AS event, poll_minute FROM ({CONNECTION_DRAIN_SQL})
  UNION ALL SELECT {KEY}, 'hydration ' || outcome, poll_minute FROM ({HYDRATION_PROGRESS_SQL})
), repaved AS (
  SELECT {KEY}, run_id FROM maintenance_runs WHERE operation_type = 'repave'
  QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY created_at DESC, updated_at DESC NULLS LAST, run_id DESC) = 1
), happened AS (
  SELECT run_id, {KEY}, min(created_at) AS event_time, 'started' AS event, '' AS subject FROM maintenance_runs GROUP BY run_id, {KEY}
  UNION SELECT run_id, {KEY}, updated_at, status, '' FROM maintenance_runs WHERE updated_at IS NOT NULL
  UNION SELECT workflow_id, {KEY}, t0 + to_microseconds(CAST(round(elapsed_s * 1e6) AS BIGINT)), goal || ' ' || outcome, CAST(job_id AS VARCHAR)
  FROM ({JOB_TRANSITIONS_SQL}) JOIN (SELECT run_id AS workflow_id, min(created_at) AS t0 FROM maintenance_runs GROUP BY run_id) USING (workflow_id)
  UNION SELECT run_id, {KEY}, poll_minute, event, '' FROM observed JOIN repaved USING ({KEY})
)
SELECT run_id, {KEY}, operation_type, event_time, event, subject
FROM happened JOIN (SELECT run_id, first(operation_type ORDER BY updated_at DESC NULLS LAST, status DESC, operation_type DESC) AS operation_type
                    FROM maintenance_runs GROUP BY run_id) USING (run_id)"""


def all_sql() -> dict[str, str]:
    """Statements by query name: those above and the ``.sql`` files beside the jobs."""
    out = {path.stem: path.read_text() for path in Path(__file__).parent.rglob("*.sql")}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
