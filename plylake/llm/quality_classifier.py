"""Factorisation machine (Rendle, 2010) quality classifier over word, structure and metadata features.

Each feature has a linear weight and a low-rank factor vector. A pairwise interaction is the dot
product of two factor vectors, and the sum over all pairs is computed in linear time using

    sum over i < j of <v_i, v_j> x_i x_j = (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2.

Feature extraction and scoring run on the executors. Training uses a sample of bounded size.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plylake.llm.arrays import (
    to_binary_array,
    borders,
    splitmix64,
    get_bytes_and_offsets,
    runs,
)
from plylake.llm.measures import RATIOS, compute_counts
from plylake.llm.texts import TextBuffer, make_text_udf
from plylake.relational import first_per_key
from plylake.scratch import ScratchDir

_WORD_BUCKETS = 1 << 17
_OTHER_BUCKETS = 1 << 14
_BINS_PER_UNIT = 8
_INDICATOR_VALUE = 0.25


class SparseFeatures(NamedTuple):
    """Sparse matrix: concatenated indices and values, plus the entry count per row (never 0)."""

    indices: np.ndarray
    values: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Training runs `steps` AdaGrad steps on at most `max_rows` labelled documents, or more steps
    if needed to complete `passes` epochs. The sample's features are capped at `max_bytes` in total;
    each document takes about 8 bytes per distinct word and never more than 1.1 MB."""

    max_rows: int = 10_000
    max_bytes: int = 128 << 20
    rank: int = 8
    steps: int = 600
    passes: int = 3
    batch_rows: int = 64
    rate: float = 0.3
    factor_rate: float = 0.02
    decay: float = 1e-4
    seed: int = 0


def featurize(texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
    """Build sparse features from an L2-normalised hashed bag of words, structure statistics (both
    numeric and binned) and `metadata`, which holds a fixed-length list of hashes per text.
    """
    buffer = TextBuffer(texts)
    counts = compute_counts(buffer)
    words = buffer.words
    buckets = (buffer.word_hashes % _WORD_BUCKETS).view(np.int64)
    sorted_keys = np.sort(words.text * _WORD_BUCKETS + buckets)
    run_starts, term_counts = runs(sorted_keys)
    text_idx, word_indices = np.divmod(sorted_keys[run_starts], _WORD_BUCKETS)

    ratios = [
        counts[num] / np.maximum(counts[denom], 1) for num, denom in RATIOS.values()
    ]
    numeric = np.column_stack([*np.sqrt(np.log1p(ratios)), np.log1p(words.counts) / 8])
    numeric_ids = np.broadcast_to(np.arange(numeric.shape[1]), numeric.shape)
    bins = (1 + (numeric * _BINS_PER_UNIT).astype(int)) * numeric.shape[1] + numeric_ids
    categorical = np.hstack(
        [bins, metadata.flatten().to_numpy().reshape(len(texts), -1)]
    )
    other_indices = _WORD_BUCKETS + (
        splitmix64(np.hstack([numeric_ids, categorical])) % _OTHER_BUCKETS
    ).view(np.int64)
    other_values = np.hstack([numeric, np.full(categorical.shape, _INDICATOR_VALUE)])

    sizes = np.bincount(text_idx, minlength=len(texts))
    insert_at = np.repeat(borders(sizes)[:-1], other_indices.shape[1])
    values = np.insert(
        np.sqrt(term_counts / words.counts[text_idx]), insert_at, other_values.ravel()
    )
    indices = np.insert(word_indices, insert_at, other_indices.ravel())
    return SparseFeatures(
        indices.astype(np.int32),
        values.astype(np.float32),
        sizes + other_indices.shape[1],
    )


@dataclass
class FactorisationMachine:
    """Fixed-size model parameters (5 MB at rank 8) and the metadata columns used in training."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def _terms(self, rows: SparseFeatures) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass; return probabilities, scaled factors (v * x) and their row sums."""
        starts = borders(rows.sizes)[:-1]
        scaled = self.factors[rows.indices] * rows.values[:, None]
        sums = np.add.reduceat(scaled, starts)
        unary_terms = (
            self.weights[rows.indices] * rows.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        logits = (
            self.bias
            + np.add.reduceat(unary_terms, starts, dtype=float)
            + (sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, scaled, sums

    def probabilities(self, rows: SparseFeatures) -> np.ndarray:
        return self._terms(rows)[0]

    def gradient(
        self, rows: SparseFeatures, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradient of the mean log loss as (bias gradient, active feature indices,
        feature gradients). Each feature's row holds its weight gradient, then its factor gradients.
        """
        probabilities, scaled, sums = self._terms(rows)
        errors = (probabilities - labels) / len(labels)
        weight_grads = (np.repeat(errors, rows.sizes) * rows.values).astype(np.float32)[
            :, None
        ]
        grads = np.hstack(
            [
                weight_grads,
                weight_grads * (np.repeat(sums, rows.sizes, axis=0) - scaled),
            ]
        )
        order = np.argsort(rows.indices, kind="stable")
        run_starts, _ = runs(rows.indices[order])
        return (
            errors.sum(),
            rows.indices[order[run_starts]],
            np.add.reduceat(grads[order], run_starts),
        )


def fit_adagrad(
    batches: list[tuple[SparseFeatures, np.ndarray]],
    training: TrainingConfig,
    metadata: Sequence[str] = (),
) -> FactorisationMachine:
    """Train a model on (features, labels) batches. With no batches, it always predicts 0.5."""
    num_features = _WORD_BUCKETS + _OTHER_BUCKETS
    parameters = np.zeros((num_features, 1 + training.rank), np.float32)
    model = FactorisationMachine(
        0.0, parameters[:, 0], parameters[:, 1:], tuple(metadata)
    )
    if batches:
        model.factors[:] = np.random.default_rng(training.seed).normal(
            0, 0.01, model.factors.shape
        )
    learning_rates = np.array(
        [training.rate] + [training.factor_rate] * training.rank, np.float32
    )
    # A positive initial accumulator keeps a rare word's first update small when its gradient is small.
    sum_sq_grads = np.full(parameters.shape, 1e-3, np.float32)
    num_steps = max(training.steps, training.passes * len(batches))
    for rows, labels in itertools.islice(itertools.cycle(batches), num_steps):
        bias_grad, active_indices, grads = model.gradient(rows, labels)
        grads += training.decay * parameters[active_indices]
        sum_sq_grads[active_indices] += grads**2
        parameters[active_indices] -= (
            learning_rates * grads / np.sqrt(sum_sq_grads[active_indices])
        )
        model.bias -= training.rate * bias_grad
    return model


def _hash_metadata(docs: DataFrame, names: Sequence[str]) -> Column:
    """Hash each column's name and value. Numeric values are binned by order of magnitude."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.rint(F.log1p(F.abs(F.col(name).cast("double"))))
        return F.col(name).cast("string")

    return F.array(
        *(F.xxhash64(F.lit(name), to_category(name)) for name in names)
    ).cast("array<bigint>")


def _pack_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    indices, values, sizes = featurize(texts, metadata)
    packed = [to_binary_array(indices, sizes), to_binary_array(values, sizes)]
    return pa.StructArray.from_arrays(packed, ["indices", "values"])


def _unpack_batch(batch: pa.RecordBatch) -> tuple[SparseFeatures, np.ndarray]:
    (indices, offsets), (values, _) = get_bytes_and_offsets(
        batch["indices"]
    ), get_bytes_and_offsets(batch["values"])
    rows = SparseFeatures(
        indices.view(np.int32), values.view(np.float32), np.diff(offsets) // 4
    )
    return rows, batch["label"].to_numpy()


def _limit_sample_bytes(sample_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect examples in `draw` order, stopping before their features exceed `max_bytes`."""
    sized_df = sample_df.withColumn(
        "bytes", F.octet_length("indices") + F.octet_length("values")
    )
    with ScratchDir(sample_df.sparkSession, "examples") as scratch:
        stored_df = scratch.keep(sized_df)
        sizes = stored_df.select("draw", "bytes").toArrow().sort_by("draw")
        over_limit = sizes["draw"].filter(
            np.cumsum(sizes["bytes"], dtype=np.int64) > max_bytes
        )
        limited_df = (
            stored_df.where(F.col("draw") < over_limit[0].as_py())
            if len(over_limit)
            else stored_df
        )
        return limited_df.toArrow().sort_by("draw")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a model to predict `labels` (doc_id, label in [0, 1]) from text and `metadata` columns.

    Samples the `training.max_rows` labelled documents with the smallest id hashes, so the model
    does not depend on partitioning. The sample is reduced further if it would exceed
    `training.max_bytes`; texts are never truncated. Null labels and labels with no matching
    document are ignored. Multiple labels for a document are averaged, and its rows are
    deduplicated. With no training examples (e.g. an empty table), the model always predicts 0.5.
    """
    sampled_labels = (
        labels.where("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(training.seed)))
        .orderBy("draw")
        .limit(training.max_rows)
    )
    inputs_df = docs.select(
        "doc_id", "text", _hash_metadata(docs, metadata).alias("metadata")
    )
    features_udf = make_text_udf(
        docs.sparkSession, _pack_features, "indices binary, values binary"
    )
    examples_df = inputs_df.join(F.broadcast(sampled_labels), "doc_id").select(
        "draw", "label", features_udf("text", "metadata").alias("features")
    )
    sample_df = first_per_key(examples_df, ["draw"], ["features"]).select(
        "draw", "label", "features.*"
    )
    batches = _limit_sample_bytes(sample_df, training.max_bytes).to_batches(
        training.batch_rows
    )
    return fit_adagrad(
        [_unpack_batch(batch) for batch in batches if len(batch)], training, metadata
    )


def quality_score(docs: DataFrame, model: FactorisationMachine) -> Column:
    """Return a column with the predicted probability of label 1 for each row of `docs`.

    The score depends only on the row's text and metadata, so duplicate rows get the same score.
    Null text is treated as empty, long text is not truncated, and null metadata is its own category.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(featurize(texts, metadata)))

    score_udf = make_text_udf(docs.sparkSession, score_batch, "double")
    return score_udf("text", _hash_metadata(docs, model.metadata))
