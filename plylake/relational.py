"""General-purpose DataFrame operations that stay parallel under key skew."""

import weakref
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plylake.runtime import Batches, map_batches

ColumnSteps = Iterator[dict[str, Column]]


def column_steps(build: Callable[[], ColumnSteps]) -> Callable[[DataFrame], DataFrame]:
    """Turn a generator of column dicts into a DataFrame transform that adds them in order.

    Each expression node costs several JVM calls, which adds up to a second per micro-batch for
    the PGN expressions. The expressions are therefore built once per SparkContext and cached.
    """
    steps_by_context = weakref.WeakKeyDictionary()

    def add_columns(df: DataFrame) -> DataFrame:
        context = df.sparkSession.sparkContext
        if context not in steps_by_context:
            steps_by_context[context] = list(build())
        for columns in steps_by_context[context]:
            df = df.withColumns(columns)
        return df

    add_columns.__name__, add_columns.__doc__ = build.__name__, build.__doc__
    return add_columns


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap `expression` so that downstream filters read its result instead of recomputing it.

    Catalyst pushes a filter through projections by inlining every expression it references,
    however expensive. It does not do this through a generator, even one that yields a single row.
    """
    return F.explode(F.array(expression))


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle."""

    def deduplicate(batches: Batches) -> Batches:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return map_batches(df, deduplicate, df.schema)


def deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame in which rows with equal keys are identical.

    Streaming state stores only the keys. Spark deduplicates map-side before the shuffle for batch
    queries but not for streams, so that step is added here.
    """
    return (
        deduplicate_within_batches(df).dropDuplicates(keys)
        if df.isStreaming
        else df.distinct()
    )


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    frequency_col: str,
    broadcast_rows: int = 10_000,
) -> DataFrame:
    """Add `found`, a struct of the non-key columns of the matching `lookup_df` row, or null.

    `lookup_df` must be unique on `keys`. The `broadcast_rows` keys with the highest `frequency_col`
    are resolved with a broadcast join. Rows with these hot keys are then salted with a hash of all
    their columns, so that they do not skew the join with the full lookup table.
    """
    value_struct = F.struct(*lookup_df.drop(*keys).columns)
    hot_keys_df = lookup_df.orderBy(F.desc(frequency_col), *keys).limit(broadcast_rows)
    salt = F.when(F.isnull("_frequent"), F.xxhash64(*keys)).otherwise(
        F.xxhash64(*df.columns)
    )
    salted_lookup_df = lookup_df.select(
        *keys, F.xxhash64(*keys).alias("_route"), value_struct.alias("_rare")
    )
    return (
        df.join(
            F.broadcast(hot_keys_df.select(*keys, value_struct.alias("_frequent"))),
            keys,
            "left",
        )
        .withColumn("_route", salt)
        .join(salted_lookup_df, [*keys, "_route"], "left")
        .select(*df.columns, F.coalesce("_frequent", "_rare").alias("found"))
    )


def top_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `position`.

    Spark also applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {limit}")


def first_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first row per key, as ordered by `order_by`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def top(df: DataFrame, order_by: list[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows, numbered from 1 in `position`.

    The limit is applied first, so only those rows pass through the single-partition window.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("position", position)


def find_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the keys of `existing_df` that also occur in `incoming_df`.

    With the incoming rows on the right of the semi join, Spark can broadcast their keys if there
    are few enough. The existing table, usually far larger, is then scanned but not shuffled.
    """
    return existing_df.select(*keys).join(incoming_df.select(*keys), keys, "left_semi")


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the incoming rows, assumed unique by key, whose keys are not in `existing_df`."""
    return incoming_df.join(
        find_existing_keys(incoming_df, existing_df, keys), keys, "left_anti"
    ).select(*incoming_df.columns)
