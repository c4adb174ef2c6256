"""Queries on training runs, cluster jobs and the object store."""

from pyspark.sql import DataFrame, SparkSession

from plylake.operators import tracking
from plylake.plans.expiry import plan_shard_expiry
from plylake.plans.upkeep import migrate_table
from plylake.queries.inputs import RUN_TIME, create_temp_lake
from plylake.scratch import new_temp_path
from plylake.sources.tables import exported_path, load


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "training_runs")


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-loss checkpoint and the final loss of each run."""
    return tracking.with_best_checkpoint(_load_runs(spark, data_dir)).select(
        "run_id", "best_epoch", "best_loss", "checkpoint_uri", "final_loss"
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest runs of each experiment with their main parameters."""
    return tracking.summarize_latest_runs(_load_runs(spark, data_dir))


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy loss and value loss by start time for each experiment's latest runs."""
    return tracking.loss_curves(_load_runs(spark, data_dir))


def tracking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts per experiment, version counts per model, and overall totals."""
    versions = load(spark, data_dir, "model_versions")
    return tracking.tracking_summary(_load_runs(spark, data_dir), versions)


def job_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported state of each cluster job."""
    return tracking.job_listing(load(spark, data_dir, "job_polls"))


def job_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster jobs by their latest status."""
    return tracking.job_status_counts(load(spark, data_dir, "job_polls"))


def job_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate and the latency of successful jobs for each script."""
    return tracking.job_latency(load(spark, data_dir, "job_polls"))


def game_table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the game table from Parquet to ORC and return the copied rows."""
    source = exported_path(data_dir, "silver_games")
    target = new_temp_path(spark, "games")
    return migrate_table(spark, source, "parquet", target, "orc")


def storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and total size for each bucket and for the whole store."""
    return tracking.storage_inventory(load(spark, data_dir, "store_objects"))


def storage_expiry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and why each object in the shard directory can be deleted after 30 days."""
    return plan_shard_expiry(
        create_temp_lake(spark), load(spark, data_dir, "store_objects"), RUN_TIME
    )
