"""Reporting views over the experiment tracker, cluster job history and object store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plylake.functions import payloads
from plylake.relational import first_per_key, top_per_key

JOB_FIELDS = ("job_id", "status", "entrypoint", "start_time", "end_time")


def _is_finite_sql(value: str) -> str:
    """Return a SQL predicate that excludes NaN and infinity. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def rank_latest_runs(runs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest runs per experiment, with a 1-based rank in `position`."""
    return top_per_key(runs, ["experiment_id"], [F.desc("start_time"), "run_id"], limit)


def summarize_latest_runs(runs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest runs per experiment with their main hyperparameters."""
    return rank_latest_runs(runs, limit).selectExpr(
        "run_id",
        "experiment_id",
        "position",
        "status",
        "start_time",
        "end_time",
        "params['batch_size'] AS batch_size",
        "params['learning_rate'] AS learning_rate",
    )


def loss_curves(runs: DataFrame, limit: int = 100) -> DataFrame:
    """Return finite policy and value losses of each experiment's latest runs, numbered by start time."""
    points = rank_latest_runs(runs, limit).selectExpr(
        "run_id",
        "experiment_id",
        "start_time",
        """stack(2, 'policy_loss', metrics['policy_loss'], 'value_loss', metrics['value_loss'])
           AS (metric, loss)""",
    )
    curve_window = Window.partitionBy("experiment_id", "metric").orderBy(
        "start_time", "run_id"
    )
    return (
        points.where(_is_finite_sql("loss"))
        .withColumn("point", F.row_number().over(curve_window))
        .select("run_id", "metric", "experiment_id", "point", "start_time", "loss")
    )


def with_best_checkpoint(runs: DataFrame) -> DataFrame:
    """Add each run's best checkpoint (lowest loss among complete epoch reports) and final loss."""
    with_reports = runs.selectExpr(
        "*",
        f"""array_min(transform(epochs, (report, place) -> if(
                report.epoch IS NOT NULL AND report.checkpoint_uri IS NOT NULL
                    AND {_is_finite_sql("report.loss")},
                struct(report.loss AS loss, report.epoch AS epoch, place,
                       report.checkpoint_uri AS uri),
                NULL))) AS best""",
        """array_max(transform(epochs, (report, place) -> if(
                report.epoch IS NOT NULL,
                struct(report.epoch AS epoch, place, report.loss AS loss),
                NULL))) AS latest""",
    )
    return with_reports.selectExpr(
        "* EXCEPT (best, latest)",
        "best.epoch AS best_epoch",
        "best.loss AS best_loss",
        "best.uri AS checkpoint_uri",
        f"if({_is_finite_sql('latest.loss')}, latest.loss, NULL) AS final_loss",
    )


def tracking_summary(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Count runs per experiment and versions per model, plus total experiments, runs and models."""
    experiments = runs.groupBy("experiment_id").agg(
        F.expr("min(experiment_name) AS name"), F.expr("count(*) AS quantity")
    )
    models = versions.groupBy("model").agg(F.expr("count(*) AS quantity"))
    run_totals = experiments.selectExpr(
        "count(*) AS found", "coalesce(sum(quantity), 0) AS runs"
    )
    totals = run_totals.selectExpr(
        "stack(2, 'experiments', found, 'runs', runs) AS (item, quantity)"
    ).union(models.selectExpr("'models'", "count(*)"))
    return (
        experiments.selectExpr(
            "'experiment' AS kind", "experiment_id AS item", "name", "quantity"
        )
        .union(models.selectExpr("'model'", "model", "model", "quantity"))
        .union(totals.selectExpr("'total'", "item", "NULL", "quantity"))
    )


def job_listing(polls: DataFrame) -> DataFrame:
    """Parse the latest poll for each job, using "-" for missing or unparseable fields."""
    latest_polls = first_per_key(polls, ["submission_id"], [F.desc("polled_at")])
    job = payloads.parse_json_object(
        F.col("payload"), dict.fromkeys(JOB_FIELDS, StringType())
    )
    return latest_polls.withColumn("job", job).selectExpr(
        "submission_id",
        *[f"coalesce(job.{name}, '-') AS {name}" for name in JOB_FIELDS],
    )


def job_status_counts(polls: DataFrame) -> DataFrame:
    """Count jobs by latest status, with the overall job count on every row."""
    counts = job_listing(polls).groupBy("status").agg(F.expr("count(*) AS jobs"))
    return counts.withColumn("total_jobs", counts.agg(F.sum("jobs")).scalar())


def job_latency(polls: DataFrame) -> DataFrame:
    """Compute job counts, error rate and successful job duration in seconds, per script.

    Jobs are pre-aggregated by duration, and the exact median is derived from those counts.
    """
    tokens = F.split("entrypoint", r"[\x20\x09-\x0D]")
    script = F.coalesce(
        F.get(F.filter(tokens, lambda token: token.endswith(".py")), 0), F.lit("-")
    )
    start, end = (
        F.when(F.col(name).rlike(r"\A[0-9]{1,18}\z"), F.col(name).try_cast("bigint"))
        for name in ("start_time", "end_time")
    )
    duration_ms = F.when((F.col("status") == "SUCCEEDED") & (end >= start), end - start)
    counts = (
        job_listing(polls)
        .select("status", script.alias("script"), duration_ms.alias("millis"))
        .groupBy("script", "millis")
        .agg(
            F.expr("count(*) AS jobs"),
            F.expr("count_if(status = 'SUCCEEDED') AS succeeded"),
            F.expr("count_if(status = 'FAILED') AS failed"),
            F.expr("count(millis) AS timed"),
        )
    )
    window = Window.partitionBy("script")
    timed_count = F.sum("timed")
    cumulative = counts.withColumns(
        {
            "total": timed_count.over(window),
            "reached": timed_count.over(window.orderBy("millis")),
        }
    )
    lower, upper = (
        f"min(if(2 * reached {op} total, millis, NULL))" for op in (">=", ">")
    )
    return cumulative.groupBy("script").agg(
        *(F.sum(name).alias(name) for name in ("jobs", "succeeded", "failed")),
        F.expr("try_divide(sum(failed), sum(succeeded + failed)) AS error_rate"),
        F.expr("sum(timed) AS timed"),
        F.expr(
            "try_divide(sum(double(millis) * timed), sum(timed)) / 1000 AS mean_seconds"
        ),
        F.expr(f"({lower} + {upper}) / 2000 AS median_seconds"),
        F.expr("max(millis) / 1000 AS max_seconds"),
    )


def storage_inventory(objects: DataFrame) -> DataFrame:
    """Count objects and bytes per bucket, and add a grand total row even if the store is empty."""
    buckets = objects.groupBy("bucket").agg(
        F.expr("count(*) AS objects"), F.expr("sum(size_bytes) AS size_bytes")
    )
    total = buckets.selectExpr(
        "true",
        "'*'",
        "count(*)",
        "coalesce(sum(objects), 0)",
        "coalesce(sum(size_bytes), 0)",
    )
    return buckets.selectExpr(
        "false AS is_total", "bucket", "1L AS buckets", "objects", "size_bytes"
    ).union(total)
