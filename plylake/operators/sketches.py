"""Find the frequent keys (heavy hitters) of a table in which nearly all keys are rare."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.runtime import Batches, extend_schema, map_batches


def _merge_counts(
    batches: list[pa.RecordBatch],
    key_cols: list[str],
    weight_col: str,
    max_counters: int,
) -> pa.Table:
    """Merge counts into a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012)."""
    counts = pa.Table.from_batches(batches).group_by(key_cols, use_threads=False)
    counts = counts.aggregate([(weight_col, "sum")])
    weights = counts[f"{weight_col}_sum"].to_numpy()
    if len(weights) > max_counters:
        weights = weights - np.partition(weights, -max_counters - 1)[-max_counters - 1]
    summary = pa.table(
        [*counts.select(key_cols).columns, weights], schema=batches[0].schema
    )
    return summary.filter(weights > 0)


def find_frequent_keys(
    df: DataFrame, key_cols: list[str], weight_col: str, error: float
) -> DataFrame:
    """Return the frequent keys with an estimated sum of their bigint `weight_col`.

    Estimates undercount by at most `error` times the total weight. Every key with a share of at
    least twice `error` is returned, and none with a share below `error`. Each task shuffles at most
    1 / `error` counters, regardless of key cardinality.
    """
    max_counters = math.ceil(1 / error)

    def summarize_partition(batches: Batches) -> Batches:
        pending, total_weight = [], 0
        for batch in batches:
            pending.append(batch)
            total_weight += int(batch[weight_col].to_numpy().sum())
            if sum(map(len, pending)) > 10 * max_counters:
                pending = [
                    batch[:0],
                    *_merge_counts(
                        pending, key_cols, weight_col, max_counters
                    ).to_batches(),
                ]
        if pending:
            summary = _merge_counts(pending, key_cols, weight_col, max_counters)
            total_row = pa.table({"total": [total_weight]})
            yield from pa.concat_tables(
                [summary, total_row], promote_options="default"
            ).to_batches()

    schema = extend_schema(df, [*key_cols, weight_col], "total bigint")
    merged_counts = (
        map_batches(df.select(*key_cols, weight_col), summarize_partition, schema)
        .groupBy(*key_cols, F.expr("total IS NOT NULL AS is_total"))
        .agg(F.sum(F.coalesce(weight_col, "total")).alias(weight_col))
    )
    # No key's weight exceeds the total, so the max is the total. Filtering only on the aggregated
    # sums lets the subquery and the main query reuse one shuffle.
    threshold = merged_counts.agg(F.max(weight_col) * error).scalar()
    return merged_counts.where(
        F.when(~F.col("is_total"), F.col(weight_col)) >= threshold
    ).drop("is_total")
