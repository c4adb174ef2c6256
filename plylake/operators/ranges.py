"""Range-partition wide rows to a target size without splitting an output file across partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plylake.runtime import parallelism
from plylake.scratch import ScratchDir

TASK_BYTES = 256 << 20

# Every shuffle task needs all boundaries, so their number is capped. Past the cap, ranges grow.
_MAX_RANGES = 1 << 20


def _compute_range_boundaries(
    keys: DataFrame, rows_per_file: int, task_bytes: int, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Return the range boundaries and the number of ranges for rows of (place, series, bytes).

    A boundary holds a range's first sort key (`place`) and that row's number within its group
    (`series`). Running totals are computed within each sorted partition, then across partitions.
    """
    sorted_keys, key_metrics = scratch.keep_measured(
        keys.orderBy("place").withColumn("part", F.spark_partition_id()),
        bytes="coalesce(sum(bytes), 1)",
    )
    target_ranges = max(
        math.ceil(key_metrics["bytes"] / task_bytes), parallelism(keys.sparkSession)
    )
    range_bytes = math.ceil(key_metrics["bytes"] / min(target_ranges, _MAX_RANGES))

    partition_sizes = sorted_keys.groupBy("series", "part").agg(
        F.expr("count(*) AS size"), F.expr("sum(bytes) AS bytes")
    )
    offsets = partition_sizes.selectExpr(
        "series",
        "part",
        "sum(bytes) OVER (ORDER BY series, part) - bytes AS bytes_ahead",
        "sum(size) OVER (PARTITION BY series ORDER BY part) - size AS rows_ahead",
    )
    partition_window = Window.partitionBy("series", "part").orderBy("place")
    numbered_keys = sorted_keys.join(offsets, ["series", "part"]).select(
        "place",
        (F.col("rows_ahead") + F.row_number().over(partition_window) - 1).alias(
            "row_number"
        ),
        (F.expr("bytes_ahead - bytes") + F.sum("bytes").over(partition_window)).alias(
            "position"
        ),
    )
    range_starts = (
        numbered_keys.where(f"row_number % {rows_per_file} = 0")
        .groupBy(F.expr(f"position div {range_bytes}"))
        .agg(F.expr("min(struct(place, row_number)) AS border"))
    )
    boundaries, boundary_metrics = scratch.keep_measured(range_starts.select("border"))
    return boundaries, max(boundary_metrics["rows"], 1)


def partition_by_file_ranges(
    df: DataFrame,
    key: str,
    rows_per_file: int,
    row_bytes_expr: str,
    scratch: ScratchDir,
    group_cols: Sequence[str] = (),
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Range-partition and sort by `group_cols` and the unique `key`, shuffling the rows once.

    Each group is split into files of `rows_per_file` rows. A partition holds whole files and about
    `task_bytes`, as estimated by the positive SQL expression `row_bytes_expr`; it holds less if
    cores would otherwise be idle. Adds `first_row`, the offset of the partition's first row within
    its group. A preliminary pass reads and sorts only the keys and size estimates.
    """
    sort_key = F.struct(*group_cols, key)
    keys = df.select(
        sort_key.alias("place"),
        F.struct(F.lit(0), *group_cols).alias("series"),
        F.expr(row_bytes_expr).cast("bigint").alias("bytes"),
    )
    boundaries_df, num_ranges = _compute_range_boundaries(
        keys, rows_per_file, task_bytes, scratch
    )
    boundaries = (
        boundaries_df.coalesce(1).agg(F.sort_array(F.collect_list("border"))).scalar()
    )

    # Binary search for the last boundary at or before each row, one step per bit.
    assigned_df = df.withColumn("_range", F.lit(0))
    range_id = F.col("_range")
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = range_id + (1 << bit)
        is_at_or_before = F.get(boundaries, candidate_id)["place"] <= sort_key
        assigned_df = assigned_df.withColumn(
            "_range", F.when(is_at_or_before, candidate_id).otherwise(range_id)
        )
    return (
        assigned_df.withColumn("first_row", F.get(boundaries, range_id)["row_number"])
        .repartitionById(num_ranges, range_id)
        .drop("_range")
        .sortWithinPartitions(*group_cols, key)
    )
