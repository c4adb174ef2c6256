"""Policy-value networks, including the small dense network stored in the model registry."""

import functools
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.kernels import encoding
from plylake.operators import registry

MAIN_MODEL = "main_net"
POLICY_UNITS = 4672
HIDDEN_UNITS = 32


class Network(ABC):
    """Base class for trainable models that can be used with `operators.scoring`.

    All parameters are stored in one flat float32 `vector`, which the trainer ships and averages.
    """

    def __init__(self, shapes: dict[str, tuple[int, ...]], seed: int):
        self.shapes = shapes
        self.vector = np.zeros(sum(map(math.prod, shapes.values())), np.float32)
        rng = np.random.default_rng(seed)
        for name, param in self.parts(self.vector).items():
            if name.endswith(".weights"):
                param[...] = rng.uniform(-1, 1, param.shape) / math.sqrt(param[0].size)

    def parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Return named, reshaped views into a flat parameter or gradient vector."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        segments = zip(self.shapes.items(), np.split(vector, ends[:-1]), strict=True)
        return {name: segment.reshape(shape) for (name, shape), segment in segments}

    @abstractmethod
    def __call__(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return policy logits and values in [-1, 1]."""

    @abstractmethod
    def loss_and_gradient(
        self, states: np.ndarray, policies: np.ndarray, values: np.ndarray
    ) -> tuple["BatchLoss", np.ndarray]:
        """Return the mini-batch loss and its gradient with respect to `vector`."""


class BatchLoss(NamedTuple):
    """Policy and value loss of a mini-batch, with counts of samples missing any or both labels."""

    policy: float
    value: float
    flawed_samples: int
    unusable_samples: int


def compute_batch_loss(
    logits: np.ndarray,
    value_logits: np.ndarray,
    policies: np.ndarray,
    values: np.ndarray,
) -> tuple[BatchLoss, np.ndarray, np.ndarray]:
    """Compute mean cross-entropy and value MSE, and their gradients w.r.t. each head's logits.

    Out-of-range policy labels are masked out of the policy loss, and non-finite value labels out
    of the value loss. The sample's other label still contributes.
    """
    has_policy = (policies >= 0) & (policies < logits.shape[1])
    has_value = np.isfinite(values)
    policy_weights, value_weights = (
        (mask / max(mask.sum(), 1)).astype(logits.dtype)
        for mask in (has_policy, has_value)
    )
    rows = np.arange(len(logits))
    policies = policies * has_policy

    shifted = logits - logits.max(axis=1, keepdims=True)
    # Clamp the logits so that tiny probabilities do not become subnormal floats, which are slow.
    exp_logits = np.exp(np.maximum(shifted, -30))
    sum_exp = exp_logits.sum(axis=1)
    predicted = np.tanh(value_logits[:, 0])
    errors = predicted - np.where(has_value, values, 0)
    loss = BatchLoss(
        policy=float(policy_weights @ (np.log(sum_exp) - shifted[rows, policies])),
        value=float(value_weights @ errors**2),
        flawed_samples=np.count_nonzero(~has_policy | ~has_value),
        unusable_samples=np.count_nonzero(~has_policy & ~has_value),
    )

    grad_logits = exp_logits * (policy_weights / sum_exp)[:, None]
    grad_logits[rows, policies] -= policy_weights
    return loss, grad_logits, (2 * value_weights * errors * (1 - predicted**2))[:, None]


def linear(parts: dict[str, np.ndarray], layer: str, inputs: np.ndarray) -> np.ndarray:
    """Apply a fully connected layer and return its pre-activation outputs."""
    outputs = inputs @ parts[f"{layer}.weights"].T
    outputs += parts[f"{layer}.bias"]
    return outputs


def linear_backward(
    parts: dict[str, np.ndarray],
    gradients: dict[str, np.ndarray],
    layer: str,
    inputs: np.ndarray,
    grad_output: np.ndarray,
) -> np.ndarray:
    """Write a `linear` layer's parameter gradients to `gradients` and return the input gradient."""
    np.matmul(grad_output.T, inputs, out=gradients[f"{layer}.weights"])
    grad_output.sum(axis=0, out=gradients[f"{layer}.bias"])
    return grad_output @ parts[f"{layer}.weights"]


class DenseNetwork(Network):
    """An MLP with one ReLU hidden layer shared by a policy head and a value head."""

    # (output units, input units) for each layer.
    LAYERS = {
        "hidden": (HIDDEN_UNITS, encoding.STATE_CELLS),
        "policy": (POLICY_UNITS, HIDDEN_UNITS),
        "value": (1, HIDDEN_UNITS),
    }

    def __init__(self, seed: int = 0):
        weight_shapes = {
            f"{layer}.weights": shape for layer, shape in self.LAYERS.items()
        }
        bias_shapes = {
            f"{layer}.bias": shape[:1] for layer, shape in self.LAYERS.items()
        }
        super().__init__(weight_shapes | bias_shapes, seed)

    def __call__(self, states):
        return self.predictor()(states)

    def predictor(self) -> functools.partial:
        """Return a double-precision prediction function over a snapshot of the current weights."""
        parts = self.parts(self.vector.astype(np.float64))
        return functools.partial(
            _predict, {k: np.asfortranarray(v) for k, v in parts.items()}
        )

    def loss_and_gradient(self, states, policies, values):
        gradient = np.empty_like(self.vector)
        parts = self.parts(self.vector)
        gradients = self.parts(gradient)
        inputs = states.reshape(len(states), -1)
        hidden = np.maximum(linear(parts, "hidden", inputs), 0)
        loss, grad_logits, grad_value = compute_batch_loss(
            linear(parts, "policy", hidden),
            linear(parts, "value", hidden),
            policies,
            values,
        )
        grad_hidden = linear_backward(parts, gradients, "policy", hidden, grad_logits)
        grad_hidden += linear_backward(parts, gradients, "value", hidden, grad_value)
        linear_backward(parts, gradients, "hidden", inputs, grad_hidden * (hidden > 0))
        return loss, gradient

    @classmethod
    def from_units(cls, units: pa.Table) -> "DenseNetwork | None":
        """Build a network from (layer, unit, bias, weights) rows, or return None if incomplete."""
        network = cls()
        parts = network.parts(network.vector)
        for layer, (num_units, num_inputs) in cls.LAYERS.items():
            rows = units.filter(pc.field("layer") == layer).sort_by("unit")
            weights = rows["weights"].combine_chunks()
            if (
                rows["unit"].to_pylist() != list(range(num_units))
                or weights.value_lengths().unique().to_pylist() != [num_inputs]
                or weights.flatten().null_count
            ):
                return None
            parts[f"{layer}.weights"].flat = weights.flatten().to_numpy()
            parts[f"{layer}.bias"][:] = rows["bias"].to_numpy()
        return network

    def to_units(self) -> pa.Table:
        """Serialize the network to one row per unit, in the format that `from_units` reads."""
        parts = self.parts(self.vector)
        return pa.concat_tables(
            pa.table(
                {
                    "layer": [layer] * num_units,
                    "unit": np.arange(num_units, dtype=np.int32),
                    "bias": parts[f"{layer}.bias"],
                    "weights": list(parts[f"{layer}.weights"]),
                }
            )
            for layer, (num_units, _) in self.LAYERS.items()
        )


def _predict(
    parts: dict[str, np.ndarray], states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(linear(parts, "hidden", states.reshape(len(states), -1)), 0)
    return linear(parts, "policy", hidden), np.tanh(
        linear(parts, "value", hidden)[:, 0]
    )


def load_networks(
    weights: DataFrame,
    versions: DataFrame,
    alias_events: DataFrame,
    aliases: Sequence[str] = registry.ROLES,
    model: str = MAIN_MODEL,
) -> dict[str, DenseNetwork]:
    """Load the network for each of a model's aliases, skipping aliases without complete weights.

    Only units that belong to the architecture are collected to the driver, 4,705 per alias.
    """
    events = alias_events.where(
        (F.col("model") == model) & F.col("alias").isin(*aliases)
    )
    resolved = registry.resolve_aliases(registry.get_current_aliases(events), versions)
    path_by_alias = dict(resolved.select("alias", "weights_path").dropna().collect())
    in_architecture = " OR ".join(
        f"layer = '{layer}' AND unit BETWEEN 0 AND {num_units - 1}"
        for layer, (num_units, _) in DenseNetwork.LAYERS.items()
    )
    units = weights.where(F.col("weights_path").isin([*path_by_alias.values()])).where(
        in_architecture
    )
    units = units.toArrow()
    networks = {
        alias: DenseNetwork.from_units(units.filter(pc.field("weights_path") == path))
        for alias, path in path_by_alias.items()
    }
    return {
        alias: network for alias, network in networks.items() if network is not None
    }
