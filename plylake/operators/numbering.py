"""Row numbering over a whole table or groups of any size, without a window over the data rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plylake.scratch import ScratchDir


def with_row_number(
    df: DataFrame,
    order_by: list[Column | str],
    scratch: ScratchDir,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based `row_number` per `partition_by` group. `order_by` must be a unique ordering.

    The rows are range-partitioned, sorted and materialized to fix the partition boundaries, which
    Spark picks by random sampling. A cumulative sum over one row per range and group then gives
    the offsets.
    """
    sorted_df = scratch.keep(
        df.orderBy(*partition_by, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    range_key = [*partition_by, "_range"]
    range_sizes = sorted_df.groupBy(*range_key).agg(
        F.expr("count(*) AS size"), F.expr("min(_serial) AS first")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy("_range")
    )
    offsets = range_sizes.select(
        *range_key, (cumulative_size - F.expr("size + first")).alias("_shift")
    )
    if not partition_by:
        # Safe to broadcast: without groups there is one row per shuffle partition at any table size.
        offsets = F.broadcast(offsets)
    return sorted_df.join(offsets, range_key).select(
        *df.columns, F.expr("_serial + _shift AS row_number")
    )
