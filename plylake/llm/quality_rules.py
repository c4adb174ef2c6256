"""Quality rules with thresholds computed from the corpus, per language and source.

Each ratio in `measures.RATIOS` is summarised in a DDSketch (Masson, Rim and Lee, 2019), a histogram
with logarithmic buckets that estimates any quantile to within one percent. Sketches merge by adding
counts, so they are pre-aggregated before the shuffle, roll up from source to language, and can be
combined across corpora with `union`. They do not depend on partitioning.

The thresholds are wide interquartile range (IQR) fences around each group's quartiles. Unlike a
fixed percentile cutoff, they reject nothing from a group that has no outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.llm.frames import (
    wrap_rows_in_struct,
    join_salted,
    materialize_decisions,
    let,
)
from plylake.llm.measures import RATIOS, text_counts
from plylake.scratch import ScratchDir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_BUCKET_GROWTH = 1.02
_MIN_RATIO = 1e-4


@dataclass(frozen=True)
class OutlierRule:
    """Rejects a `ratio` above its upper fence and, if `two_sided`, below its lower fence.

    `slack` is added to the IQR, which is zero when most documents have the same value.
    """

    ratio: str
    slack: float
    two_sided: bool = False


@dataclass(frozen=True)
class FenceConfig:
    """Outlier fence settings. Fences are placed `reach` IQRs beyond the quartiles.

    Each source's sketch is smoothed with `prior_documents` pseudo-observations from its language's
    distribution, and each language's with the same number from the corpus. A small source therefore
    gets roughly its language's fences, and its own data gradually takes over as it grows.
    """

    rules: tuple[OutlierRule, ...] = (
        OutlierRule("word_length", 0.4, two_sided=True),
        OutlierRule("symbol_share", 0.01),
        OutlierRule("capital_share", 0.04),
        OutlierRule("digit_share", 0.06),
        OutlierRule("punctuation_share", 0.02),
        OutlierRule("dup_line_share", 0.1),
        OutlierRule("stutter_share", 0.04),
    )
    reach: float = 4.0
    prior_documents: int = 50


def _ratio(name: str) -> Column:
    numerator, denominator = RATIOS[name]
    return F.expr(f"counts.{numerator} / greatest(counts.{denominator}, 1)")


def _fails_base_rules() -> Column:
    return F.expr(
        f"counts.n_words < {MIN_WORDS} "
        f"OR 100 * counts.n_repeat_words > {MAX_REPEAT_PERCENT} * counts.n_words"
    )


def _bucket_midpoint(value: Column) -> Column:
    upper = F.pow(_BUCKET_GROWTH, F.ceil(F.log(_BUCKET_GROWTH, value)))
    return F.when(value >= _MIN_RATIO, upper * 2 / (1 + _BUCKET_GROWTH)).otherwise(0.0)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Return each `row` with its `origin` (a struct of lang and source) and its text `counts`."""
    return wrap_rows_in_struct(docs).select(
        "row",
        F.struct("row.lang", "row.source").alias("origin"),
        text_counts(docs.sparkSession, "row.text").alias("counts"),
    )


def build_quantile_sketches(counts_df: DataFrame) -> DataFrame:
    """Aggregate `with_text_counts` output to (origin, ratio, value, documents), one row per bucket."""
    bucketed_ratios = [_bucket_midpoint(_ratio(name)).alias(name) for name in RATIOS]
    return (
        counts_df.select("origin", *bucketed_ratios)
        .unpivot("origin", list(RATIOS), "ratio", "value")
        .groupBy("origin", "ratio", "value")
        .agg(F.count("*").alias("documents"))
    )


def _iqr_bounds(rule: OutlierRule, iqr_multiplier: float) -> Column:
    def compute_bounds(quartiles: Column) -> Column:
        margin = iqr_multiplier * (quartiles[1] - quartiles[0] + rule.slack)
        low = quartiles[0] - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high"))

    value = F.when(F.col("ratio") == rule.ratio, F.col("value"))
    return let(
        F.percentile(value, [0.25, 0.75], F.col("documents")), compute_bounds
    ).alias(rule.ratio)


def _quantile_samples(num_samples: int) -> Column:
    """Aggregate sketches to `num_samples` pseudo-observations per ratio, at evenly spaced quantiles."""
    quantile_levels = ", ".join(
        f"{(i + 0.5) / num_samples}D" for i in range(num_samples)
    )
    quantile_exprs = (
        f"""transform(percentile(if(ratio = '{name}', value, NULL), array({quantile_levels}), documents),
                      x -> struct('{name}' AS ratio, x AS value, 1L AS documents))"""
        for name in RATIOS
    )
    return F.expr(f"concat({', '.join(quantile_exprs)}) AS typical")


def compute_thresholds(
    sketches_df: DataFrame, fences: FenceConfig = FenceConfig()
) -> DataFrame:
    """Compute (origin, limits) from quantile sketches, with a `low` and `high` limit per rule."""
    limits = F.struct(*(_iqr_bounds(rule, fences.reach) for rule in fences.rules))
    prior_samples = _quantile_samples(fences.prior_documents)
    bucket_cols = ["ratio", "value", "documents"]
    sketches_df = sketches_df.withColumn("language", F.struct("origin.lang"))
    origins = sketches_df.select("origin", "language").distinct()

    languages = origins.select("language").distinct()
    corpus_priors = languages.withColumn(
        "typical", sketches_df.agg(prior_samples).scalar()
    )
    language_priors = (
        sketches_df.select("language", *bucket_cols)
        .union(corpus_priors.select("language", F.inline("typical")))
        .groupBy("language")
        .agg(prior_samples)
    )
    origin_priors = join_salted(
        origins, language_priors, "language", spread_by="origin"
    )
    return (
        sketches_df.select("origin", *bucket_cols)
        .union(origin_priors.select("origin", F.inline("typical")))
        .groupBy("origin")
        .agg(limits.alias("limits"))
    )


def apply_thresholds(counts_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Join `with_text_counts` output to its thresholds and add base_failed, broken_rules and kept.

    A row whose origin has no thresholds violates no outlier rule. Falls back to a salted join when
    the thresholds are too large to broadcast, since the corpus may be skewed towards one source.
    """

    def name_if_violated(ratio: str) -> Column:
        in_bounds = _ratio(ratio).between(
            F.col(f"limits.{ratio}.low"), F.col(f"limits.{ratio}.high")
        )
        return F.when(~in_bounds, ratio)

    violations = F.array_compact(
        F.array(*map(name_if_violated, limits_df.schema["limits"].dataType.names))
    )
    limits_df, is_broadcast = materialize_decisions(
        limits_df, "octet_length(to_json(struct(origin, limits)))"
    )
    if is_broadcast:
        joined_df = counts_df.join(limits_df, "origin", "left")
    else:
        joined_df = join_salted(counts_df, limits_df, "origin", spread_by="row.doc_id")
    return (
        joined_df.withColumns(
            {"base_failed": _fails_base_rules(), "broken_rules": violations}
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop("limits")
    )


def _fit_and_apply_thresholds(counts_df: DataFrame, fences: FenceConfig) -> DataFrame:
    with ScratchDir(counts_df.sparkSession, "quality-sketches") as scratch:
        sketches_df = scratch.keep(
            build_quantile_sketches(counts_df.where(~_fails_base_rules()))
        )
        return apply_thresholds(counts_df, compute_thresholds(sketches_df, fences))


def evaluate_quality(docs: DataFrame, fences: FenceConfig = FenceConfig()) -> DataFrame:
    """Return doc_id, the `measures.COUNT_NAMES` columns, base_failed, kept and broken_rules per row.

    A document fails the base rules if it has fewer than 20 words (including null or empty text) or
    more than 30 percent of its words are in repeated n-grams. It is kept if it passes the base rules
    and is within all fences, bounds inclusive. A null lang or source forms its own group.
    Duplicate rows are each counted and get the same result, and rows with a null doc_id are handled
    like any other. Documents that fail the base rules never affect the fences.
    """
    counts_df = with_text_counts(docs).withColumn("row", F.struct("row.doc_id"))
    stored_df = ScratchDir(docs.sparkSession, "text-counts").keep(counts_df)
    return _fit_and_apply_thresholds(stored_df, fences).select(
        "row.doc_id", "counts.*", "base_failed", "kept", "broken_rules"
    )


def drop_low_quality(docs: DataFrame, fences: FenceConfig = FenceConfig()) -> DataFrame:
    """Keep rows that pass `evaluate_quality`. Computes counts twice to avoid materialising texts."""
    return (
        _fit_and_apply_thresholds(with_text_counts(docs), fences)
        .where("kept")
        .select("row.*")
    )
