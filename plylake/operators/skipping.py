"""Data skipping for looking up a batch of string keys in a much larger table of sorted files.

Spark only skips data using predicates known when it plans the scan, so the batch is summarized as
a bounded number of spans that cover all its keys. The spans prune files with known key ranges and
provide a pushdown filter for file statistics, page indexes and Bloom filters. An exact join
follows, so the spans only affect how much data is read, never the result.
"""

import bisect
import itertools
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.runtime import Batches, map_batches

MAX_SPANS = 8192

# Parquet tests a page against the min and max of an IN list, so split the list at its widest gaps.
_NUM_CLUSTERS = 32


class KeySpan(NamedTuple):
    """An inclusive key range from `low` to `high`. If `exact`, its endpoints are its only keys."""

    low: str
    high: str
    exact: bool


def compute_key_spans(
    df: DataFrame, key_col: str, limit: int = MAX_SPANS
) -> list[KeySpan]:
    """Return at most `limit` ascending spans that cover all non-null keys.

    Keys are grouped by the longest prefix length that stays within the limit. An outlier key, such
    as that of a late-arriving game, therefore gets its own span even in a large batch.
    """
    keys = df.select(F.col(key_col).alias("key")).dropna()

    def collect_spans(group_expr: Column) -> list[KeySpan]:
        spans = keys.groupBy(group_expr).agg(
            F.expr("min(key) AS low"),
            F.expr("max(key) AS high"),
            F.expr("count(*) <= 2 OR min(key) = max(key) AS exact"),
        )
        span_table = (
            spans.select(*KeySpan._fields).orderBy("low").limit(limit + 1).toArrow()
        )
        return [KeySpan(**span) for span in span_table.to_pylist()]

    spans = collect_spans(F.col("key"))
    if len(spans) <= limit:
        return spans
    lower_bound = -1
    upper_bound = max(len(span.low) for span in spans) + 1
    while upper_bound - lower_bound > 1:
        prefix_length = (lower_bound + upper_bound + 1) // 2
        if (
            len(candidate_spans := collect_spans(F.substring("key", 1, prefix_length)))
            <= limit
        ):
            lower_bound, spans = prefix_length, candidate_spans
        else:
            upper_bound = prefix_length
    return spans


def _to_sql_literal(text: str) -> str:
    """Return a SQL literal for an untrusted key, hex-encoding it unless it is alphanumeric."""
    return f"'{text}'" if text.isalnum() else f"string(X'{text.encode().hex()}')"


def within(key_col: str, spans: list[KeySpan]) -> Column:
    """Build a predicate that matches every key in the spans and can be pushed down to a scan."""
    gap_indices = sorted(
        range(1, len(spans)),
        key=lambda i: len(commonprefix([spans[i - 1].high, spans[i].low])),
    )
    predicates = ["false"]
    for start, end in itertools.pairwise(
        [0, *sorted(gap_indices[: _NUM_CLUSTERS - 1]), len(spans)]
    ):
        cluster = spans[start:end]
        if exact_keys := {
            key for span in cluster if span.exact for key in (span.low, span.high)
        }:
            predicates.append(
                f"{key_col} IN ({', '.join(map(_to_sql_literal, sorted(exact_keys)))})"
            )
        if inexact_spans := [span for span in cluster if not span.exact]:
            predicates.append(
                f"{key_col} >= {_to_sql_literal(inexact_spans[0].low)} AND {key_col} <= {_to_sql_literal(inexact_spans[-1].high)}"
            )
    return F.expr(" OR ".join(predicates))


def filter_overlapping_ranges(ranges: DataFrame, spans: list[KeySpan]) -> DataFrame:
    """Return the rows whose key range, from `low` to `high`, overlaps any of the spans."""
    upper_bounds = [span.high for span in spans]

    def overlaps(low: str, high: str) -> bool:
        index = bisect.bisect_left(upper_bounds, low)
        return index < len(spans) and spans[index].low <= high

    def filter_partition(batches: Batches) -> Batches:
        for batch in batches:
            mask = map(overlaps, batch["low"].to_pylist(), batch["high"].to_pylist())
            yield batch.filter(pa.array(mask, pa.bool_()))

    return map_batches(ranges.dropna(subset="low"), filter_partition, ranges.schema)
