"""DuckDB SQL equivalents of the tracking queries."""

BEST_CHECKPOINT = """
WITH reports AS (
    SELECT run_id, generate_subscripts(epochs, 1) AS place, unnest(epochs, recursive := true)
    FROM training_runs
), best AS (
    SELECT run_id, epoch AS best_epoch, loss AS best_loss, checkpoint_uri FROM reports
    WHERE epoch IS NOT NULL AND checkpoint_uri IS NOT NULL AND isfinite(loss)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loss, epoch, place) = 1
), latest AS (
    SELECT run_id, CASE WHEN isfinite(loss) THEN loss END AS final_loss FROM reports
    WHERE epoch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC, place DESC) = 1
)
SELECT run_id, best_epoch, best_loss, checkpoint_uri, final_loss
FROM training_runs LEFT JOIN best USING (run_id) LEFT JOIN latest USING (run_id)"""

_NEWEST_RUNS = """
SELECT *, (row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id))::INTEGER
          AS position
FROM training_runs QUALIFY position <= 100"""

LATEST_RUNS = f"""
SELECT run_id, experiment_id, position, status,
       make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(end_time)) AS end_time,
       params['batch_size'] AS batch_size, params['learning_rate'] AS learning_rate
FROM ({_NEWEST_RUNS})"""

LOSS_CURVES = f"""
SELECT run_id, metric, experiment_id,
       (row_number() OVER (PARTITION BY experiment_id, metric ORDER BY start_time, run_id))::INTEGER
           AS point,
       make_timestamp(epoch_us(start_time)) AS start_time, metrics[metric] AS loss
FROM (SELECT *, unnest(['policy_loss', 'value_loss']) AS metric FROM ({_NEWEST_RUNS}))
WHERE isfinite(metrics[metric])"""

TRACKING_SUMMARY = """
SELECT 'experiment' AS kind, experiment_id AS item, min(experiment_name) AS name,
       count(*) AS quantity
FROM training_runs GROUP BY experiment_id
UNION ALL SELECT 'model', model, model, count(*) FROM model_versions GROUP BY model
UNION ALL SELECT 'total', 'experiments', NULL, count(DISTINCT experiment_id) FROM training_runs
UNION ALL SELECT 'total', 'runs', NULL, count(*) FROM training_runs
UNION ALL SELECT 'total', 'models', NULL, count(DISTINCT model) FROM model_versions"""

JOB_LISTING = """
SELECT submission_id,
       coalesce(job ->> '$.job_id', '-') AS job_id,
       coalesce(job ->> '$.status', '-') AS status,
       coalesce(job ->> '$.entrypoint', '-') AS entrypoint,
       coalesce(job ->> '$.start_time', '-') AS start_time,
       coalesce(job ->> '$.end_time', '-') AS end_time
FROM (SELECT submission_id, CASE WHEN json_valid(payload) THEN payload END AS job FROM job_polls
      QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY polled_at DESC) = 1)"""

JOB_STATUS_COUNTS = f"""
SELECT status, count(*) AS jobs,
       (SELECT count(DISTINCT submission_id) FROM job_polls) AS total_jobs
FROM ({JOB_LISTING}) GROUP BY status"""

STORAGE_INVENTORY = """
SELECT grouping(bucket) = 1 AS is_total, coalesce(bucket, '*') AS bucket,
       count(DISTINCT bucket) AS buckets, count(*) AS objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM store_objects GROUP BY ROLLUP (store_objects.bucket)"""

JOB_LATENCY_REPORT = rf"""
WITH jobs AS (
    SELECT status,
           coalesce(list_filter(regexp_split_to_array(entrypoint, '[\x20\x09-\x0D]'),
                                lambda word: suffix(word, '.py'))[1], '-') AS script,
           CASE WHEN regexp_full_match(start_time || ' ' || end_time, '\d{{1,18}} \d{{1,18}}')
                THEN (end_time::BIGINT - start_time::BIGINT) / 1000 END AS elapsed,
           CASE WHEN status = 'SUCCEEDED' AND elapsed >= 0 THEN elapsed END AS seconds
    FROM ({JOB_LISTING})
)
SELECT script, count(*) AS jobs, count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       failed / nullif(succeeded + failed, 0) AS error_rate, count(seconds) AS timed,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM jobs GROUP BY script"""

GAME_TABLE_MIGRATION = "SELECT * FROM silver_games"
