"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Growing
from n to n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake.llm.frames import wrap_rows_in_struct
from plylake.operators.numbering import with_row_number
from plylake.runtime import ship_package
from plylake.scratch import ScratchDir

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorised, with about ln(num_shards) jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    state = keys.astype(np.uint64)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        state = state * _LCG_MULTIPLIER + 1
        next_shard = np.floor(
            (shard_ids[active_idx] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        )
        in_range = next_shard < num_shards
        state = state[in_range]
        active_idx = active_idx[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def shard_for_key(spark: SparkSession, key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Null is a valid key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    ship_package(spark)
    return F.arrow_udf(compute_shards, "int")(F.xxhash64(key))


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Return (row, shard, slot): each row as a struct, its shard and its zero-based index in it.

    Slots are ordered by key hash, which gives a stable pseudo-random order. Rows with equal keys,
    including nulls, get the same shard and consecutive slots. The text does not affect assignment.
    Row numbering is distributed across tasks, so shards can be arbitrarily large. Input columns may
    have any name, and empty input returns no rows.
    """
    spark = docs.sparkSession
    key_col = F.col("row")[key]
    with ScratchDir(spark, "shards") as scratch:
        sharded_df = scratch.keep(
            wrap_rows_in_struct(docs).withColumns(
                {
                    "shard": shard_for_key(spark, key_col, num_shards),
                    "serial": F.monotonically_increasing_id(),
                }
            )
        )
        sort_keys = ["shard", F.xxhash64(key_col), key_col, "serial"]
        ranked_df = with_row_number(sharded_df, sort_keys, ScratchDir(spark, "slots"))
    # Safe to broadcast: one row per shard, regardless of table size.
    shard_offsets = F.broadcast(
        ranked_df.groupBy("shard").agg(F.min("row_number").alias("first"))
    )
    return ranked_df.join(shard_offsets, "shard").selectExpr(
        "row", "shard", "row_number - first AS slot"
    )


def find_moved_rows(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return (row, shard, new_shard) for the rows that move when the shard count changes."""
    spark = docs.sparkSession
    key_col = F.col("row")[key]
    old_shard = shard_for_key(spark, key_col, num_shards)
    new_shard = shard_for_key(spark, key_col, new_num_shards)
    return (
        wrap_rows_in_struct(docs)
        .withColumns({"shard": old_shard, "new_shard": new_shard})
        .where("shard != new_shard")
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> str:
    """Write Parquet to `output_dir`/shard=N, splitting large shards into multiple files.

    `output_dir` must not exist yet. Empty input writes no partitions. All input columns are kept:
    underscores are appended to "shard" until it is unique, and that partition column name is returned.
    """
    partition_col = "shard"
    existing_cols = {column.lower() for column in docs.columns}
    while partition_col in existing_cols:
        partition_col += "_"
    sharded_df = docs.withColumn(
        partition_col, shard_for_key(docs.sparkSession, key, num_shards)
    )
    sharded_df.hint("rebalance", partition_col).write.partitionBy(
        partition_col
    ).parquet(output_dir)
    return partition_col
