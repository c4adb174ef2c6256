"""Spark runtime helpers: session setup, partition sizing and shipping this package to executors."""

import functools
import math
import os
import tempfile
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plylake import paths

Batches = Iterator[pa.RecordBatch]

# Above this many partitions, shuffle bookkeeping overhead outweighs the benefit of smaller tasks.
_MAX_PARTITIONS = 1 << 17
_UNKNOWN_BYTES = (1 << 63) - 1
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the jobs. `master` defaults to spark-submit's setting."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A job has more stages than the default cache holds, and streams repeat them every batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("plylake").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that the session has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes within the block, for jobs with wide rows.

    Spark's default batches reach 64 MB, and each Python worker uses several times its batch size
    in memory. An oversized row is still sent whole, and a limit set on the session takes priority.
    """
    return default_settings(spark, _SMALL_BATCH_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def compute_bound_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds a compute-bound stage.

    By default, adaptive query execution sizes partitions by bytes alone, which leaves cores idle.
    """
    return max(
        parallelism(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def estimate_partitions(df: DataFrame, task_bytes: int = 32 << 20) -> int:
    """Estimate one partition per `task_bytes` of input, and at least `compute_bound_partitions`.

    Uses plan statistics, so no Spark job is triggered. Sources of unknown size are ignored.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
    known_bytes = sum(size for size in sizes if size < _UNKNOWN_BYTES)
    partitions_by_size = min(math.ceil(known_bytes / task_bytes), _MAX_PARTITIONS)
    return max(compute_bound_partitions(df.sparkSession), partitions_by_size)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, including on executors added later.

    The archive is built under the SparkFiles root directory, which Spark cleans up when the
    application ends.
    """
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    temp_dir = tempfile.mkdtemp(
        prefix=f"{package_dir.name}-", dir=SparkFiles.getRootDirectory()
    )
    archive_path = os.path.join(temp_dir, f"{os.path.basename(temp_dir)}.zip")
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(archive_path)
    _contexts_with_package.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a function that uses this package. All output columns are nullable."""
    mounted_buckets = dict(paths.mounted)

    @functools.wraps(func)
    def wrapper(batches: Batches) -> Batches:
        paths.mounted.update(mounted_buckets)
        return func(batches)

    ship_package(df.sparkSession)
    return df.mapInArrow(
        wrapper, schema if isinstance(schema, str) else schema.toNullable()
    )


def extend_schema(df: DataFrame, columns: list[str], extra_ddl: str) -> StructType:
    """Return the schema of the given `columns` of `df`, followed by the fields in `extra_ddl`."""
    return StructType(
        [df.schema[name] for name in columns] + StructType.fromDDL(extra_ddl).fields
    )
