-- Time that each changefeed's lag stayed within half an hour. A snapshot holds until the next, for an hour at most.
WITH snapshots AS (
  SELECT cluster_name, deployment_env, region, job_id, observed_at, high_water_timestamp, status
  FROM job_status WHERE job_type = 'CHANGEFEED' AND poll_goal IS NULL
  UNION ALL
  SELECT cluster_name, deployment_env, region, job_id, observed_at, high_water_timestamp, status FROM changefeed_history
), once AS (
  SELECT *, CAST(floor(high_water_timestamp) AS HUGEINT) AS mark FROM snapshots
  WHERE observed_at BETWEEN TIMESTAMPTZ '2026-11-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-01 03:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY cluster_name, deployment_env, region, job_id, observed_at
                             ORDER BY high_water_timestamp DESC NULLS LAST, status DESC NULLS LAST) = 1
), held AS (
  SELECT *, (mark + 500000000) // 1000000000 - (epoch_us(observed_at) + 500000) // 1000000 AS latency,
         (epoch_us(coalesce(lead(observed_at) OVER job, TIMESTAMPTZ '2026-12-01 03:00:00+00')) - epoch_us(observed_at)) / 1e6 AS gap,
         row_number() OVER job AS place
  FROM once WINDOW job AS (PARTITION BY cluster_name, deployment_env, region, job_id ORDER BY observed_at)
), judged AS (
  SELECT *, least(gap, 3600) AS s, latency IS NOT NULL AND coalesce(status NOT IN ('succeeded', 'failed', 'canceled'), true) AS measured,
         measured AND latency <= -1800 AS late
  FROM held
), cut AS (
  -- a place where no run of late snapshots goes through: the snapshot is not late, or nothing held before it
  SELECT *, sum(CASE WHEN NOT late OR coalesce(gap_before > 3600, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY cluster_name, deployment_env, region, job_id ORDER BY place) AS run
  FROM (SELECT *, lag(gap) OVER (PARTITION BY cluster_name, deployment_env, region, job_id ORDER BY place) AS gap_before FROM judged)
), runs AS (
  SELECT cluster_name, deployment_env, region, job_id, run, coalesce(sum(s) FILTER (WHERE measured), 0) AS measured_s,
         sum(s) FILTER (WHERE late) AS late_s
  FROM cut GROUP BY ALL
)
SELECT cluster_name, deployment_env, region, job_id, sum(measured_s) AS measured_s, coalesce(sum(late_s), 0) AS late_s,
       1 - coalesce(sum(late_s), 0) / nullif(sum(measured_s), 0) AS within_share, CAST(count(late_s) AS INTEGER) AS breaches,
       coalesce(max(late_s), 0) AS longest_breach_s
FROM runs GROUP BY cluster_name, deployment_env, region, job_id
