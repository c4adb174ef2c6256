"""Queries for shards, the training feed, and model scoring and training."""

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake.models.network import load_networks
from plylake.models.trainer import NoTrainingDataError
from plylake.operators import feed, scoring
from plylake.operators.feed import FeedSettings
from plylake.operators.registry import ROLES
from plylake.operators.samples import with_sparse_state
from plylake.operators.scoring import Model
from plylake.plans import generation, training
from plylake.queries.inputs import load_shard_listing, create_temp_lake
from plylake.sources import shards
from plylake.sources.tables import empty, load, repartition_if_small


def _load_predictors(
    spark: SparkSession, data_dir: str, *aliases: str
) -> dict[str, Model]:
    tables = (
        load(spark, data_dir, x)
        for x in ("model_weights", "model_versions", "alias_events")
    )
    return {
        alias: net.predictor() for alias, net in load_networks(*tables, aliases).items()
    }


def tensor_shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and sample count of each shard."""
    return shards.audit(repartition_if_small(load_shard_listing(spark, data_dir)))


def training_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of all usable shards, read from a directory of shard files."""
    lake = create_temp_lake(spark)
    shards.write_shard_files(
        lake, repartition_if_small(load_shard_listing(spark, data_dir))
    )
    pool = with_sparse_state(training.publish_pool(lake))
    return pool.select(
        "path", "sample_index", "origin", "state_ones", "policy", "value"
    )


def replay_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently modified shards."""
    return feed.replay_window(load_shard_listing(spark, data_dir))


def training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five epochs of mini-batches for four workers and return each batch's label sums."""
    lake = create_temp_lake(spark)
    shard_listing = load_shard_listing(spark, data_dir)
    return training.publish_feed(lake, shard_listing, FeedSettings()).selectExpr(
        "epoch",
        "path",
        "batch_index",
        "shard_rank",
        "worker",
        "size(policies) AS samples",
        "aggregate(policies, 0L, (total, policy) -> total + policy) AS policy_sum",
        "aggregate(values, 0D, (total, value) -> total + value) AS value_sum",
    )


def score_positions(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Score every logged self-play position with `model`, which defaults to the champion."""
    model = model or _load_predictors(spark, data_dir, "champion").get("champion")
    if model is None:
        return empty(spark, f"game_id bigint, ply int, {scoring.SCORE_SCHEMA}")
    return scoring.score_logged_positions(
        load(spark, data_dir, "selfplay_positions"), model
    )


def sample_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's and the challenger's losses on every stored sample."""
    samples = shards.select_samples(
        shards.decode(repartition_if_small(load_shard_listing(spark, data_dir)))
    )
    return scoring.compute_sample_losses(
        samples, _load_predictors(spark, data_dir, *ROLES)
    )


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's and the challenger's loss for one epoch over all shards."""
    return scoring.compute_epoch_loss(sample_losses(spark, data_dir), ROLES)


def train_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger from the champion's weights, register it, and return one row per epoch."""
    lake = create_temp_lake(spark, data_dir)
    shard_listing = load_shard_listing(spark, data_dir)
    return training.train_challenger(
        lake, shard_listing, uuid.uuid4().hex, FeedSettings()
    )


def generation_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export self-play, then train, register and evaluate a challenger. Return a row per stage."""
    lake = create_temp_lake(spark, data_dir)
    name = uuid.uuid4().hex
    results = lake.arena_results.read()
    return generation.run_generation(lake, name, FeedSettings(), arena_results=results)


def training_run_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training first without shards and then with them, and return both tracked runs."""
    lake = create_temp_lake(spark, data_dir)
    run_ids = [uuid.uuid4().hex, uuid.uuid4().hex]
    for run_id, shard_listing in zip(
        run_ids,
        (shards.list_shards(lake), load_shard_listing(spark, data_dir)),
        strict=True,
    ):
        with contextlib.suppress(NoTrainingDataError):
            training.train_challenger(lake, shard_listing, run_id, FeedSettings())
    attempt = F.array_position(F.lit(run_ids), F.col("run_id")).cast("int")
    runs = (
        lake.tracked_runs()
        .where(F.col("run_id").isin(run_ids))
        .withColumn("attempt", attempt)
    )
    return runs.join(lake.model_versions.read(), "run_id", "left").selectExpr(
        "attempt",
        "run_id",
        "status",
        "int(params.num_workers) AS num_workers",
        "int(params.batch_size) AS batch_size",
        "double(params.learning_rate) AS learning_rate",
        "int(params.epochs) AS epochs",
        "size(epochs) AS reports",
        *(
            f"metrics.{name} AS {name}"
            for name in ("final_loss", "policy_loss", "value_loss")
        ),
        "version",
    )
