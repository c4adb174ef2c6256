"""Data-parallel training of a network, with one Spark job per epoch.

Every worker starts an epoch from the same weights and runs Adam updates on its own mini-batches.
Spark then averages the workers' weights and moments block by block, so the driver collects only
one copy of the network regardless of the worker count. Failed tasks are safe to retry.
"""

import collections
import copy
import io
import json
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake import paths
from plylake.kernels import encoding
from plylake.models.network import Network
from plylake.operators.feed import FeedSettings
from plylake.runtime import Batches, map_batches

LEARNING_RATE = 0.0001

# Adam hyperparameters: the moment decay rates (beta1, beta2) and epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8

_BLOCK_SIZE = 1 << 14
_TOTAL_COLUMNS = (
    "batches",
    "samples",
    "scored_batches",
    "flawed_samples",
    "policy_sum",
    "value_sum",
)
_BLOCK_SCHEMA = (
    f"block bigint, {' double, '.join(_TOTAL_COLUMNS)} double, numbers array<float>"
)


class NoTrainingDataError(ValueError):
    """Raised when no shard contains a sample with a valid label."""


class EpochReport(NamedTuple):
    """Training metrics for one epoch, aggregated across all workers.

    `loss` is the mean batch loss, measured before each update, and equals `policy_loss` plus
    `value_loss`. Batches with no valid label are excluded from the mean. `flawed_samples` counts
    the samples that lack a valid policy or value.
    """

    epoch: int
    batches: int
    samples: int
    loss: float
    policy_loss: float | None = None
    value_loss: float | None = None
    flawed_samples: int = 0


def best_epoch(history: list[EpochReport]) -> int:
    """Return the epoch with the lowest loss, breaking ties by the earliest epoch."""
    return min(history, key=lambda report: (report.loss, report.epoch)).epoch


def adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Update `state` (rows: weights, first moment, second moment) in place. `step` is 1-based."""
    weights, first_moment, second_moment = state
    first_moment *= _MEAN_DECAY
    first_moment += (1 - _MEAN_DECAY) * gradient
    second_moment *= _SQUARE_DECAY
    second_moment += (1 - _SQUARE_DECAY) * gradient * gradient
    bias_correction = math.sqrt(1 - _SQUARE_DECAY**step)
    step_size = learning_rate * bias_correction / (1 - _MEAN_DECAY**step)
    weights -= (
        step_size * first_moment / (np.sqrt(second_moment) + _EPSILON * bias_correction)
    )


def _iter_tensors(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for packed_states, policies, values in zip(*batch.columns, strict=True):
            states = encoding.to_network_input(
                encoding.states_of_packed(packed_states.values)
            )
            yield states, policies.values.to_numpy(), values.values.to_numpy()


def _average_block(copies: pa.Table) -> pa.Table:
    """Average one state block across workers, weighted by each worker's mini-batch count."""
    copies = copies.sort_by([(name, "ascending") for name in _TOTAL_COLUMNS])
    stacked = (
        copies["numbers"].combine_chunks().flatten().to_numpy().reshape(len(copies), -1)
    )
    mean = np.average(stacked, axis=0, weights=copies["batches"].to_numpy()).astype(
        np.float32
    )
    totals = {name: [copies[name].to_numpy().sum()] for name in _TOTAL_COLUMNS}
    return pa.table({"block": copies["block"][:1], **totals, "numbers": [mean]})


def _run_epoch(
    minibatches: DataFrame,
    network: Network,
    state: np.ndarray,
    steps: int,
    learning_rate: float,
) -> pa.Table:
    """Train on each partition of `minibatches` from `state` and return the averaged blocks."""
    broadcast_model = minibatches.sparkSession.sparkContext.broadcast((network, state))

    def train_partition(batches: Batches) -> Batches:
        local_network, local_state = map(copy.copy, broadcast_model.value)
        local_network.vector = local_state[0]
        totals = collections.Counter()
        for states, policies, values in _iter_tensors(batches):
            loss, gradient = local_network.loss_and_gradient(states, policies, values)
            totals.update(
                batches=1,
                samples=len(states),
                scored_batches=int(loss.unusable_samples < len(states)),
                flawed_samples=loss.flawed_samples,
                policy_sum=loss.policy,
                value_sum=loss.value,
            )
            adam_step(local_state, gradient, steps + totals["batches"], learning_rate)
        if totals:
            sizes = np.diff(
                [*range(0, local_state.size, _BLOCK_SIZE), local_state.size]
            )
            yield pa.record_batch(
                {
                    "block": np.arange(len(sizes)),
                    **{
                        name: np.full(len(sizes), totals[name], float)
                        for name in _TOTAL_COLUMNS
                    },
                    "numbers": encoding.to_list_array(local_state.ravel(), sizes),
                }
            )

    trained_df = map_batches(
        minibatches.select("packed_states", "policies", "values"),
        train_partition,
        _BLOCK_SCHEMA,
    )
    try:
        averaged_df = trained_df.groupBy("block").applyInArrow(
            _average_block, _BLOCK_SCHEMA
        )
        return averaged_df.toArrow().sort_by("block")
    finally:
        broadcast_model.unpersist()


def _build_epoch_report(epoch: int, blocks: pa.Table) -> EpochReport:
    totals = [blocks[name][0].as_py() if len(blocks) else 0 for name in _TOTAL_COLUMNS]
    batches, samples, scored_batches, flawed_samples, policy_sum, value_sum = totals
    if not scored_batches:
        raise NoTrainingDataError(
            f"Nothing to train on in epoch {epoch}: no shard is usable."
        )
    losses = policy_sum / scored_batches, value_sum / scored_batches
    return EpochReport(
        epoch, int(batches), int(samples), sum(losses), *losses, int(flawed_samples)
    )


class CheckpointManager:
    """Manages the checkpoints and progress file of one training run.

    Of the checkpoints saved by this instance, only the best and the latest are retained.
    """

    def __init__(self, folder: str, staging: str):
        self.folder, self.staging = folder, staging
        self._saved: dict[int, str] = {}

    def uri(self, epoch: int) -> str:
        return f"{self.folder}/checkpoint_{epoch:06d}"

    def history(self) -> list[EpochReport]:
        progress_uri = f"{self.folder}/progress.json"
        reports = (
            json.loads(paths.read_bytes(progress_uri))
            if paths.exists(progress_uri)
            else []
        )
        return [EpochReport(**report) for report in reports]

    def load(self, epoch: int) -> np.ndarray:
        """Load an epoch's state, with one row for the weights and one for each Adam moment."""
        return np.load(io.BytesIO(paths.read_bytes(f"{self.uri(epoch)}/state.npy")))

    def save(self, state: np.ndarray, history: list[EpochReport]) -> None:
        buffer = io.BytesIO()
        np.save(buffer, state)
        state_uri = f"{self.uri(history[-1].epoch)}/state.npy"
        paths.write_bytes(state_uri, buffer.getvalue(), self.staging)
        progress = json.dumps([report._asdict() for report in history]).encode()
        paths.write_bytes(f"{self.folder}/progress.json", progress, self.staging)
        for epoch in self._saved.keys() - {best_epoch(history)}:
            filesystem, stale_path = paths.resolve(self._saved.pop(epoch))
            filesystem.delete_file(stale_path)
        self._saved[history[-1].epoch] = state_uri

    def restore_best(self, network: Network) -> Network:
        """Load the weights of the run's best epoch into `network`."""
        network.vector = self.load(best_epoch(self.history()))[0]
        return network


def fit(
    network: Network,
    feed: DataFrame,
    settings: FeedSettings,
    checkpoints: CheckpointManager,
    learning_rate: float = LEARNING_RATE,
) -> list[EpochReport]:
    """Train `network` on the output of `build_training_feed` and restore its best epoch's weights.

    A checkpoint is saved after every epoch. Training resumes from the latest checkpoint, if any.
    """
    history = checkpoints.history()
    if history:
        state = checkpoints.load(history[-1].epoch)
    else:
        state = np.pad(network.vector[None], [(0, 2), (0, 0)])
    for epoch in range(len(history), settings.epochs):
        epoch_df = (
            feed.where(F.col("epoch") == epoch)
            .repartitionById(settings.workers, "worker")
            .sortWithinPartitions("shard_rank", "batch_index")
        )
        steps = math.ceil(sum(report.batches for report in history) / settings.workers)
        blocks = _run_epoch(epoch_df, network, state, steps, learning_rate)
        history.append(_build_epoch_report(epoch, blocks))
        state = (
            blocks["numbers"].combine_chunks().flatten().to_numpy().reshape(state.shape)
        )
        checkpoints.save(state, history)
    checkpoints.restore_best(network)
    return history
