"""Batch inference and loss computation.

A model is any picklable callable that maps float32 states [n, 12, 8, 8] to policy logits [n, k] and
values [n]. Logits are reduced in the task that computes them and never materialized as a column.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.kernels import encoding
from plylake.operators.feed import with_batch_index
from plylake.relational import deduplicate_within_batches
from plylake.runtime import Batches, extend_schema, map_batches, estimate_partitions

Model = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

SCORE_SCHEMA = "best_policy int, best_prob double, pred_value double"
LOSS_COLUMNS = ("policy_loss", "value_loss", "loss")

# Small enough for the logits to fit in the CPU cache.
_STATES_PER_CALL = 32


def _evaluate(model: Model, states: np.ndarray, policies: np.ndarray) -> np.ndarray:
    """Return a [4, n] array of best policy, its probability, predicted value and policy loss.

    The loss is the cross-entropy against `policies`, or NaN where the model has no such logit.
    """
    results = np.empty((4, len(states)))
    for start in range(0, len(states), _STATES_PER_CALL):
        rows = slice(start, start + _STATES_PER_CALL)
        logits, values = model(encoding.to_network_input(states[rows]))
        row_indices = np.arange(len(logits))
        best_policy = logits.argmax(axis=1)
        shifted_logits = np.subtract(
            logits, logits[row_indices, best_policy][:, None], dtype=np.float64
        )
        has_logit = (policies[rows] >= 0) & (policies[rows] < logits.shape[1])
        target_logits = np.where(
            has_logit, shifted_logits[row_indices, policies[rows] * has_logit], np.nan
        )
        exp_logits = np.exp(shifted_logits, out=shifted_logits)
        exp_logits[row_indices, best_policy] = 0
        other_exp_sum = exp_logits.sum(axis=1)
        results[:, rows] = (
            best_policy,
            1 / (1 + other_exp_sum),
            np.ravel(values),
            np.log1p(other_exp_sum) - target_logits,
        )
    return results


def score_positions(positions: DataFrame, model: Model) -> DataFrame:
    """Replace each row's `board` with the model's best_policy, best_prob and pred_value."""
    keep_cols = [name for name in positions.columns if name != "board"]

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            states = encoding.states_of_boards(batch["board"])
            best_policy, best_prob, pred_value, _ = _evaluate(
                model, states, np.zeros(len(batch), int)
            )
            columns = [
                *batch.select(keep_cols).columns,
                best_policy.astype(np.int32),
                best_prob,
                pred_value,
            ]
            yield pa.record_batch(
                columns, names=[*keep_cols, "best_policy", "best_prob", "pred_value"]
            )

    return map_batches(
        positions, score_partition, extend_schema(positions, keep_cols, SCORE_SCHEMA)
    )


def score_logged_positions(positions: DataFrame, model: Model) -> DataFrame:
    """Deduplicate the plies in the self-play log and score each one."""
    plies = deduplicate_within_batches(positions.select("game_id", "ply", "board"))
    num_partitions = estimate_partitions(positions)
    return score_positions(
        plies.repartition(num_partitions, "game_id", "ply").distinct(), model
    )


def compute_sample_losses(samples: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute the cross-entropy and squared value error per model `alias` and sample.

    Samples are repartitioned, so a very large shard is scored by many tasks. If the model has no
    logit for a sample's policy, its policy_loss and loss are null.
    """

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            states = encoding.states_of_packed(batch["packed_state"])
            for alias, model in models.items():
                _, _, pred_value, policy_loss = _evaluate(
                    model, states, batch["policy"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "alias": pa.repeat(alias, len(batch)),
                        "path": batch["path"],
                        "sample_index": batch["sample_index"],
                        "policy_loss": pa.array(policy_loss, from_pandas=True),
                        "value_loss": (pred_value - batch["value"].to_numpy()) ** 2,
                    }
                )

    # Adjacent samples are similar, so keeping them together improves shuffle compression.
    sample_block = F.expr("sample_index div 64")
    partitioned_samples = samples.repartition(
        estimate_partitions(samples), "path", sample_block
    )
    schema = "alias string, path string, sample_index int, policy_loss double, value_loss double"
    return map_batches(partitioned_samples, score_partition, schema).withColumn(
        "loss", F.expr("policy_loss + value_loss")
    )


def compute_epoch_loss(
    losses: DataFrame, aliases: Sequence[str], batch_size: int = 8
) -> DataFrame:
    """Return each alias's unweighted mean of mini-batch mean losses, or infinity if it has none."""
    batch_losses = (
        with_batch_index(losses.where("loss IS NOT NULL"), batch_size)
        .groupBy("alias", "path", "batch_index")
        .agg(
            F.expr("count(*) AS samples"),
            *[F.avg(name).alias(name) for name in LOSS_COLUMNS],
        )
    )
    expected_aliases = losses.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(aliases))).alias("alias")
    )
    return (
        batch_losses.unionByName(expected_aliases, allowMissingColumns=True)
        .groupBy("alias")
        .agg(
            F.expr("count(samples) AS batches"),
            F.expr("coalesce(sum(samples), 0) AS samples"),
            *[
                F.expr(f"coalesce(avg({name}), double('inf')) AS {name}")
                for name in LOSS_COLUMNS
            ],
        )
    )
