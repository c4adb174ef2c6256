"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import functools
import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plylake import paths
from plylake.runtime import is_local

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


@functools.cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="plylake-")


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return paths.qualify(spark, folder or _create_local_temp_dir())


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def observe_metrics(frame: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an Observation of the row count (`rows`) and the SQL aggregates in `metrics`.

    Returns the observed DataFrame and the Observation, which is populated once an action has run.
    """
    observation = Observation()
    columns = [
        F.expr(sql).alias(name) for name, sql in {"rows": "count(*)", **metrics}.items()
    ]
    return frame.observe(observation, *columns), observation


def write(
    frame: DataFrame, folder: str, mode: str, file_format: str, **options: Any
) -> None:
    """Write a table, passing any extra `options` to the DataFrameWriter."""
    # Hadoop commits every finished task that it finds under the attempt ID, 0 by default. A random
    # ID excludes tasks left by a killed append, whose rows are being written again.
    options["mapreduce.job.application.attempt.id"] = 1 + secrets.randbits(30)
    if file_format == "parquet":
        # Boards and states are several times smaller with Zstandard than with the default codec.
        conf = frame.sparkSession.conf
        options["compression"] = conf.get("spark.sql.parquet.compression.codec", "zstd")
    frame.write.save(folder, file_format, mode, **options)


def write_with_metrics(
    frame: DataFrame,
    folder: str,
    mode: str = "errorifexists",
    file_format: str = "parquet",
    **metrics: str,
) -> dict[str, Any]:
    """Write a table and return its row count (`rows`) and the `metrics` aggregates in one pass."""
    frame, observation = observe_metrics(frame, **metrics)
    write(frame, folder, mode, file_format)
    return observation.get


def run_with_metrics(frame: DataFrame, **metrics: str) -> dict[str, Any]:
    """Execute `frame` for its side effects and return the same metrics as `write_with_metrics`."""
    frame, observation = observe_metrics(frame, **metrics)
    frame.write.format("noop").mode("append").save()
    return observation.get


class ScratchDir:
    """A temporary directory for one job's intermediate tables.

    Unlike a checkpoint, a written table supports column pruning and has accurate size statistics,
    which Spark uses to choose join strategies. When used as a context manager, the directory is
    deleted on exit; otherwise it is retained, because a returned DataFrame may still read from it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_temp_path(spark, label)
        if stack := _cleanup_stack.get():
            stack.callback(self.discard)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this directory and its tables. Works on any file system Spark can write to."""
        filesystem, hadoop_path = paths.resolve_hadoop_path(self._spark, self._folder)
        filesystem.delete(hadoop_path, True)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` as a Parquet table and return a DataFrame that reads it."""
        return self.keep_measured(frame)[0]

    def keep_measured(
        self, frame: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `frame` like `keep`, also returning the metrics from `write_with_metrics`."""
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        metric_values = write_with_metrics(frame, folder, **metrics)
        return (
            frame.sparkSession.read.schema(frame.schema).parquet(folder),
            metric_values,
        )


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, delete every `ScratchDir` created within the block.

    This includes directories that back the DataFrames returned by operators, so any result needed
    afterwards must be written out inside the block.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
