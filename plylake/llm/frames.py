"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.llm.arrays import to_binary_array, runs
from plylake.runtime import compute_bound_partitions
from plylake.scratch import ScratchDir

# Session config key and default value for the broadcast threshold in `materialize_decisions`.
BROADCAST_LIMIT_KEY = "spark.plylake.decisionBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"))


def materialize_decisions(
    decisions: DataFrame, row_bytes: int | str
) -> tuple[DataFrame, bool]:
    """Materialize a narrow table for joining to the texts, and return (table, is_broadcast).

    The table gets a broadcast hint if its size, measured with the per-row SQL expression
    `row_bytes`, is within the configured limit. Broadcasting avoids shuffling the texts, which
    saves far more than Spark's own broadcast threshold assumes.
    """
    spark = decisions.sparkSession
    materialized, metrics = ScratchDir(spark, "decisions").keep_measured(
        decisions, size=f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {row_bytes}), 0)"
    )
    can_broadcast = metrics["size"] <= int(
        spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(materialized) if can_broadcast else materialized, can_broadcast


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup`, which has one row per `key`, salting the join key to mitigate skew.

    The salt is a hash of `spread_by`, which distributes a hot key's rows across all partitions.
    Each lookup row is replicated only for the salts that occur with its key, so rare keys are not
    amplified. `df` is scanned twice.
    """
    num_salts = 4 * compute_bound_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


class ShuffleCodec:
    """Pack many small records for shuffling, with one row per destination block and batch.

    Each field of a packed row holds the raw bytes of a NumPy array, which amortizes Spark's per-row
    overhead across all the records in that row.
    """

    def __init__(self, **dtypes: type):
        self._dtypes = dtypes
        self.schema = ", ".join(
            ["block bigint", *(f"{name} binary" for name in dtypes)]
        )

    def pack(self, block_ids: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        downcast_ids = block_ids.astype(np.min_scalar_type(block_ids.max(initial=0)))
        order = np.argsort(downcast_ids, kind="stable")
        starts, sizes = runs(downcast_ids[order])
        columns = {
            name: to_binary_array(values.astype(dtype, copy=False)[order], sizes)
            for (name, dtype), values in zip(self._dtypes.items(), fields, strict=True)
        }
        return pa.record_batch(
            {"block": block_ids[order[starts]].astype(np.int64), **columns}
        )

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        return [
            np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
            for name, dtype in self._dtypes.items()
        ]
