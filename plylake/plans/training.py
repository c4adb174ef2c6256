"""Train a model on the shards and register it as the challenger."""

import logging
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake import schemas
from plylake.functions import pointers
from plylake.layout import TRAINER_FOLDER_PREFIX
from plylake.models import trainer
from plylake.models.network import MAIN_MODEL, DenseNetwork, load_networks
from plylake.models.trainer import LEARNING_RATE, CheckpointManager, EpochReport
from plylake.operators import feed
from plylake.operators.feed import FeedSettings
from plylake.plans import registry
from plylake.scratch import ScratchDir
from plylake.sources import manifest, shards
from plylake.sources.lake import Lake
from plylake.sources.tables import from_records

log = logging.getLogger(__name__)

EXPERIMENT = "challenger_training"


def publish_pool(lake: Lake) -> DataFrame:
    """Decode the manifest's current shards into one sample table and report unusable shards."""
    with ScratchDir(lake.spark, "pool") as scratch:
        decoded = shards.decode_in_parallel(manifest.current(lake), scratch)
        decoded = lake.publish("gold/pool", decoded)
    lake.report_problems("skipped_shards", shards.select_skipped_shards(decoded))
    return shards.select_samples(decoded).withColumn("origin", shards.origin())


def publish_feed(
    lake: Lake, available_shards: DataFrame, settings: FeedSettings
) -> DataFrame:
    """Publish mini-batches from the latest `available_shards` and report unusable shards.

    Returns batches with float states, 64-bit policies and float values. States are stored packed.
    """
    with ScratchDir(lake.spark, "feed") as scratch:
        window_shards = feed.select_window_shards(available_shards, settings.window)
        decoded = scratch.keep(shards.decode_in_parallel(window_shards, scratch))
        lake.report_problems("skipped_shards", shards.select_skipped_shards(decoded))
        batches = feed.build_training_feed(shards.select_samples(decoded), settings)
        return feed.with_float_states(lake.publish("gold/feed", batches))


def get_checkpoint_manager(lake: Lake, model: str, run_id: str) -> CheckpointManager:
    """Return the checkpoint manager for the run's subdirectory of the model directory."""
    return CheckpointManager(
        f"{lake.models}/{model}/{TRAINER_FOLDER_PREFIX}{run_id}", lake.staging
    )


def _build_epoch_table(lake: Lake, history: list[EpochReport]) -> DataFrame:
    best_epoch = trainer.best_epoch(history)
    return from_records(
        lake.spark,
        [
            report._asdict() | {"is_best": report.epoch == best_epoch}
            for report in history
        ],
        "epoch int, batches bigint, samples bigint, loss double, is_best boolean",
    )


def _load_champion_or_random(lake: Lake, model: str, seed: int) -> DenseNetwork:
    tables = (lake.model_weights, lake.model_versions, lake.alias_events)
    networks = load_networks(*(table.read() for table in tables), ["champion"], model)
    if not networks:
        log.warning(
            "%s has no usable champion; training starts from random weights.", model
        )
    return networks.get("champion") or DenseNetwork(seed)


def _write_weights(lake: Lake, network: DenseNetwork, checkpoint_uri: str) -> None:
    weights_path = pointers.weights_path(F.lit(checkpoint_uri)).alias("weights_path")
    units = lake.spark.createDataFrame(network.to_units()).select(weights_path, "*")
    lake.model_weights.append_new(units.coalesce(1), ["weights_path", "layer", "unit"])


def _log_run(lake: Lake, record: dict[str, Any], status: str) -> DataFrame:
    end_time = None if status == "RUNNING" else datetime.now(UTC)
    updated_record = record | {"status": status, "end_time": end_time}
    run = from_records(lake.spark, [updated_record], schemas.TABLES["training_runs"])
    lake.own_runs.merge(run)
    return run


def _build_run_results(
    history: list[EpochReport], checkpoints: CheckpointManager
) -> dict[str, Any]:
    last_report = history[-1]
    best_epoch = trainer.best_epoch(history)
    epochs = [{"epoch": report.epoch, "loss": report.loss} for report in history]
    epochs[best_epoch]["checkpoint_uri"] = checkpoints.uri(best_epoch)
    metrics = {
        "final_loss": last_report.loss,
        "policy_loss": last_report.policy_loss,
        "value_loss": last_report.value_loss,
        "flawed_samples": last_report.flawed_samples,
    }
    return {"metrics": metrics, "epochs": epochs}


def train_challenger(
    lake: Lake,
    available_shards: DataFrame,
    run_id: str,
    settings: FeedSettings,
    learning_rate: float = LEARNING_RATE,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Train from the champion's weights and register the best checkpoint as the challenger.

    Returns one row per epoch. The run is tracked as RUNNING at the start, then as FINISHED, or
    FAILED if an error is raised. Calling this again with the same `run_id` resumes the run without
    registering a duplicate version.
    """
    parameters = asdict(settings) | {"learning_rate": learning_rate}
    parameters["num_workers"] = parameters.pop("workers")
    record = {
        "run_id": run_id,
        "experiment_id": EXPERIMENT,
        "experiment_name": EXPERIMENT,
        "model": model,
        "start_time": datetime.now(UTC),
        "params": {name: str(value) for name, value in parameters.items()},
        "metrics": {},
        "epochs": [],
    }
    _log_run(lake, record, "RUNNING")
    try:
        network = _load_champion_or_random(lake, model, settings.seed)
        checkpoints = get_checkpoint_manager(lake, model, run_id)
        batches = publish_feed(lake, available_shards, settings)
        history = trainer.fit(network, batches, settings, checkpoints, learning_rate)
        _write_weights(lake, network, checkpoints.uri(trainer.best_epoch(history)))
    except BaseException as error:
        _log_run(lake, record, "FAILED" if isinstance(error, Exception) else "KILLED")
        raise
    if num_invalid := history[-1].flawed_samples:
        log.warning(
            "%d samples of run %s lack a usable policy or value.", num_invalid, run_id
        )
    run = _log_run(lake, record | _build_run_results(history, checkpoints), "FINISHED")
    registry.register_pending_runs(lake, run)
    return _build_epoch_table(lake, history)
