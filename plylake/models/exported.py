"""Inference with an externally trained network exported to ONNX."""

import functools
from dataclasses import dataclass

import numpy as np


@functools.lru_cache(maxsize=4)
def _get_session(graph: bytes):
    """Return a session cached per worker and graph. It uses one thread, as a task has one core."""
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError(
            "Scoring an ONNX model needs onnxruntime on the executors."
        ) from error
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        graph, options, providers=["CPUExecutionProvider"]
    )


@dataclass(frozen=True)
class OnnxModel:
    """A model for `operators.scoring` that wraps an ONNX graph with outputs (logits, values)."""

    graph: bytes

    def __call__(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        session = _get_session(self.graph)
        logits, values = session.run(None, {session.get_inputs()[0].name: states})
        return logits, values
