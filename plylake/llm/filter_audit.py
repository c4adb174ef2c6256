"""Measure filter overlap and what each filter removes at every step of every filter order.

The texts are scanned once. Each document gets a bitmask of the filters it fails, and the corpus is
aggregated into cells: document counts per (part, mask). A recursive CTE then extends each prefix of
a filter order with every unused filter, tracking the bits applied so far and computing the new
step's metrics from the part's cells.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.scratch import ScratchDir

# Failure condition for each filter, as a SQL predicate over a document's `text` and `words` array.
FILTER_RULES = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DEDUP_FILTER = "E"

# Each part produces one row per step of each filter order: 322,560 rows at this limit.
_MAX_FILTERS = 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Metrics for the step that adds `bit` to `applied`, as name -> (field to sum, cell predicate).
_REMOVED_AT_STEP_SQL = "cell.mask & (applied | bit) = bit"
_STEP_METRICS = {
    "kept": ("documents", "cell.mask & (applied | bit) = 0"),
    "removed": ("documents", _REMOVED_AT_STEP_SQL),
    "redundant": ("documents", "cell.mask & bit != 0 AND cell.mask & applied != 0"),
    "unique_fails": ("documents", "cell.mask = bit"),
    "good_lost": ("good", _REMOVED_AT_STEP_SQL),
    "toxic_lost": ("toxic", _REMOVED_AT_STEP_SQL),
}
_STEP_METRICS_SQL = ", ".join(
    f"aggregate(cells, 0L, (total, cell) -> total + if({predicate}, cell.{field}, 0)) AS {name}"
    for name, (field, predicate) in _STEP_METRICS.items()
)
_STEP_SCHEMA = ", ".join(f"{name}: bigint" for name in _STEP_METRICS)

# Without LIMIT ALL, Spark caps a recursive CTE at one million rows, which 3,100 parts would reach.
_FILTER_ORDERS_SQL = f"""
WITH RECURSIVE prefixes (part, prefix, applied, steps) AS (
    SELECT part, '', 0, CAST(array() AS array<struct<{_STEP_SCHEMA}>>) FROM {{parts}}
    UNION ALL
    SELECT part, prefix || letter, applied | bit, array_append(steps, struct({_STEP_METRICS_SQL}))
    FROM prefixes JOIN {{parts}} USING (part)
    LATERAL VIEW inline(filters) AS letter, bit
    WHERE applied & bit = 0
)
SELECT part, prefix, steps FROM prefixes LIMIT ALL
"""


def compute_failure_masks(
    docs: DataFrame,
    rules: Mapping[str, Column | str] = FILTER_RULES,
    part: str = "source",
) -> DataFrame:
    """Return (doc_id, part, mask, documents), where bit i of `mask` is set if the text fails rule
    i. The next bit marks duplicates: a smaller doc_id anywhere in the table has the same text.

    Null texts and parts are treated as empty strings. Identical rows collapse into one row, counted
    in `documents`, and are not flagged as duplicates of each other. Rows with a null doc_id are
    never flagged as duplicates and never cause another row to be flagged.
    """
    predicates = (
        F.expr(rule) if isinstance(rule, str) else rule for rule in rules.values()
    )
    bits = (
        F.when(predicate, 1 << i).otherwise(0) for i, predicate in enumerate(predicates)
    )
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
    rule_masks = ScratchDir(docs.sparkSession, "masks").keep(
        texts.select(
            "doc_id",
            "part",
            sum(bits, F.lit(0)).alias("mask"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    # Include doc_id in the join key so that heavily duplicated texts do not cause skew.
    originals = rule_masks.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return (
        rule_masks.groupBy(*rule_masks.columns)
        .agg(F.count("*").alias("documents"))
        .join(
            originals.withColumn("is_original", F.lit(True)),
            ["digest", "doc_id"],
            "left",
        )
        .selectExpr(
            "doc_id",
            "part",
            f"mask | if(is_original OR doc_id IS NULL, 0, {1 << len(rules)}) AS mask",
            "documents",
        )
    )


def aggregate_masks(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_failure_masks` into (part, mask, documents, good, toxic).

    A document is good if any of its labels has quality = 1, and toxic if any has toxic = 1.
    Documents with missing or null labels count as neither.
    """
    label_flags = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS is_good"),
        F.expr("bool_or(toxic = 1) AS is_toxic"),
    )
    return (
        masks.join(label_flags, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.expr("sum(documents) AS documents"),
            F.expr("sum(if(is_good, documents, 0)) AS good"),
            F.expr("sum(if(is_toxic, documents, 0)) AS toxic"),
        )
    )


def evaluate_filter_orders(cells: DataFrame, filter_names: str) -> DataFrame:
    """Return one row of metrics per part, filter_order and step (1-based).

    `cells` is the output of `aggregate_masks`, with mask bit i corresponding to filter_names[i].

    The metrics are:
    - kept: documents remaining after the step.
    - removed: documents removed at the step.
    - good_lost, toxic_lost: removed documents labelled good or toxic, respectively.
    - redundant: documents that fail the step's filter but were removed earlier.
    - unique_fails: documents that fail only the step's filter.
    - shapley: the filter's removals summed over all orders. Divide by the number of orders to get
      its Shapley value.
    """
    if not 0 < len(set(filter_names)) == len(filter_names) <= _MAX_FILTERS:
        raise ValueError(
            f"There must be 1 to {_MAX_FILTERS} filters, each with its own letter."
        )
    filters = [
        F.struct(F.lit(name), F.lit(1 << i)) for i, name in enumerate(filter_names)
    ]
    parts = ScratchDir(cells.sparkSession, "cells").keep(
        cells.groupBy("part").agg(
            F.expr("collect_list(struct(mask, documents, good, toxic)) AS cells"),
            F.array(*filters).alias("filters"),
        )
    )
    steps = (
        cells.sparkSession.sql(_FILTER_ORDERS_SQL, parts=parts)
        .where(F.length("prefix") == len(filter_names))
        .selectExpr(
            "part", "prefix AS filter_order", "posexplode(steps) AS (place, figures)"
        )
    )
    return steps.selectExpr(
        "part",
        "filter_order",
        "place + 1 AS step",
        "figures.*",
        """sum(figures.removed)
               OVER (PARTITION BY part, substr(filter_order, place + 1, 1)) AS shapley""",
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column | str] = FILTER_RULES,
    copy_filter: str = DEDUP_FILTER,
    part: str = "source",
) -> DataFrame:
    """Run `evaluate_filter_orders` for `rules` plus an exact-duplicate filter named `copy_filter`.

    Filter names must be single letters. A rule that evaluates to null counts as a pass. Texts are
    never truncated, other columns are ignored, and an empty input produces no rows. See
    `compute_failure_masks` and `aggregate_masks` for how nulls and identical rows are handled.
    """
    if any(len(name) != 1 for name in (*rules, copy_filter)):
        raise ValueError("A filter is named by a single letter.")
    cells = aggregate_masks(compute_failure_masks(docs, rules, part), labels)
    return evaluate_filter_orders(cells, "".join(rules) + copy_filter)
