"""Detect PII in documents using weak supervision. Tasks run only built-in Spark functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. Vote
patterns are counted across the whole corpus. From those counts, expectation-maximisation estimates
labeler reliabilities and soft labels, which are used to train a logistic span classifier. The
classifier is then applied as a column expression. Valid email addresses, IP addresses, card numbers
and international phone numbers are always reported, regardless of their score.

Most names appear in no gazetteer and follow no context cue, so every labeler abstains on them. The
classifier scores these by their neighbouring words, using weights learned from the names that did
receive votes.
"""

import functools
import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.llm.frames import let
from plylake.llm.pii_labelers import (
    PII_PATTERNS,
    LABELERS,
    PREFILTER_SUBSTRINGS,
    is_valid_base_span,
)
from plylake.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    fit_abstention_model,
)
from plylake.scratch import ScratchDir

_CONTEXT_CHARS = 32
_LENGTH_BINS = 6
# Capture the two words before a span and the word after it.
_NEIGHBOUR_PATTERNS = [
    ("before", r"(\S+)\s+\S+\s*\z"),
    ("before", r"(\S+)\s*\z"),
    ("after", r"(\S+)"),
]
_NEIGHBOUR_BUCKETS = 1 << 14
# Matches are delimited by a control character. Existing occurrences are first replaced with another.
_FENCE, _STAND_IN = "\x01", "\x02"


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights for votes, PII kinds and span lengths. Names
    with no votes are scored with a separate bias and a weight for each hashed neighbouring word.
    """

    reliabilities: dict[str, float]
    vote_weights: list[float]
    kind_weights: list[float]
    length_weights: list[float]
    unvoted_bias: float
    neighbour_weights: list[float]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling, since growing an array one element at a time is quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, add_shifted
    )


def _split_on_matches(text: Column, has_digit: Column, kind: str) -> Column:
    """Split the text so that matches of `kind` are at odd indices; null if the prefilter fails."""
    prefilters = [
        text.contains(substring) for substring in PREFILTER_SUBSTRINGS.get(kind, [])
    ] or [has_digit]
    delimited = F.regexp_replace(text, PII_PATTERNS[kind], f"{_FENCE}$0{_FENCE}")
    return F.when(
        functools.reduce(operator.or_, prefilters), F.split(delimited, _FENCE)
    )


def _build_match_spans(pieces: Column, kind_number: Column) -> Column:
    def build_span(end_offsets: Column, i: Column) -> Column:
        return F.struct(
            end_offsets[i - 1].alias("start"),
            kind_number.alias("kind_number"),
            end_offsets[i].alias("end"),
            F.lit(list(PII_PATTERNS))[kind_number].alias("kind"),
            pieces[i].alias("value"),
            F.right(pieces[i - 1], F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(pieces[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    match_indices = F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2))
    end_offsets = _prefix_sums(
        F.transform(pieces, lambda piece: F.length(piece).cast("long"))
    )
    matches = let(
        end_offsets,
        lambda offsets: F.transform(match_indices, lambda i: build_span(offsets, i)),
    )
    return F.when(F.array_size(pieces) > 1, matches).otherwise(F.array())


def _hash_neighbours(span: Column) -> Column:
    words = (
        F.lower(F.regexp_extract(span[side], pattern, 1))
        for side, pattern in _NEIGHBOUR_PATTERNS
    )
    hashes = (F.hash(F.lit(position), word) for position, word in enumerate(words))
    buckets = F.array(*(F.pmod(value, F.lit(_NEIGHBOUR_BUCKETS)) for value in hashes))
    return F.when(span["kind"] == "name", buckets)


def _apply_labelers(span: Column) -> Column:
    return F.struct(
        *(span[name].alias(name) for name in ("start", "kind_number", "end")),
        is_valid_base_span(span).alias("valid"),
        F.array(*(labeler(span) for labeler in LABELERS.values())).alias("votes"),
        _hash_neighbours(span).alias("neighbours"),
    )


def candidates(text: Column | str) -> Column:
    """Return a text's candidate spans with labeler votes, ordered by start and then by kind."""

    def split_for_each_kind(sanitized_text: Column) -> Column:
        return let(
            sanitized_text.rlike("[0-9]"),
            lambda has_digit: F.array(
                *(
                    _split_on_matches(sanitized_text, has_digit, kind)
                    for kind in PII_PATTERNS
                )
            ),
        )

    sanitized_text = F.replace(
        F.coalesce(text, F.lit("")), F.lit(_FENCE), F.lit(_STAND_IN)
    )
    match_spans = F.flatten(
        F.transform(let(sanitized_text, split_for_each_kind), _build_match_spans)
    )
    return F.sort_array(F.transform(match_spans, _apply_labelers))


def _length_bin(span: Column) -> Column:
    return F.least(
        F.floor(F.log2(span["end"] - span["start"])), F.lit(_LENGTH_BINS - 1)
    )


def _fit_neighbour_weights(labelled_df: DataFrame) -> tuple[float, list[float]]:
    """Fit on all names with no negative votes. Collects at most one row per hash bucket."""
    cue_vote_sql = f"votes[{list(LABELERS).index('context_cue')}]"
    names_df = labelled_df.where("array_min(votes) >= 0").selectExpr(
        f"{cue_vote_sql} > 0 AS cued",
        f"size(array_remove(votes, 0)) > {cue_vote_sql} AS listed",
        "explode(neighbours) AS bucket",
    )
    conditions = [
        "listed AND NOT cued",
        "NOT listed AND NOT cued",
        "listed AND cued",
        "cued",
    ]
    counts_df = names_df.groupBy("bucket").agg(
        *(F.count_if(F.expr(condition)) for condition in conditions)
    )
    counts = np.zeros((len(conditions), _NEIGHBOUR_BUCKETS))
    for bucket, *bucket_counts in counts_df.collect():
        counts[:, bucket] = bucket_counts
    bias, weights = fit_abstention_model(
        *counts[:2], *counts[2:].sum(axis=1) / len(_NEIGHBOUR_PATTERNS)
    )
    return bias, weights.tolist()


def fit(candidates_df: DataFrame) -> SpanModel:
    """Fit a model on the `candidates` column. With no candidates, all labelers get equal weight."""
    span = F.col("span")
    spans_df = candidates_df.select(F.explode_outer("candidates").alias("span")).where(
        span.isNotNull()
    )
    pattern_counts = sorted(
        spans_df.groupBy(span["votes"], span["kind_number"], _length_bin(span))
        .count()
        .collect()
    )
    matrix = np.array([[*votes, *rest] for votes, *rest in pattern_counts], int)
    matrix = matrix.reshape(-1, len(LABELERS) + 3)
    votes, (kind_idx, length_bins, counts) = matrix[:, :-3], matrix[:, -3:].T
    reliability, soft_labels = estimate_reliabilities(votes, counts)

    features = np.hstack(
        [votes, np.eye(len(PII_PATTERNS))[kind_idx], np.eye(_LENGTH_BINS)[length_bins]]
    )
    prior = np.pad(
        np.log(reliability / (1 - reliability)), (0, len(PII_PATTERNS) + _LENGTH_BINS)
    )
    weights = fit_logistic(features, soft_labels, counts, prior)
    weight_groups = np.split(
        weights, [len(LABELERS), len(LABELERS) + len(PII_PATTERNS)]
    )
    reliabilities = dict(zip(LABELERS, reliability.tolist(), strict=True))
    neighbour_params = _fit_neighbour_weights(spans_df.select("span.*"))
    return SpanModel(
        reliabilities, *(group.tolist() for group in weight_groups), *neighbour_params
    )


def spans(candidate_spans: Column, model: SpanModel, min_score: float = 0.75) -> Column:
    """Return the `candidates` classified as PII, each with its kind, start, end and score."""
    # A single string reaches the JVM in one call and is constant-folded to an array before tasks run.
    serialized_weights = F.lit(
        " ".join(f"{weight:.3f}" for weight in model.neighbour_weights)
    )
    neighbour_weights = F.split(serialized_weights, " ").cast("array<double>")

    def add_score(span: Column) -> Column:
        terms = F.zip_with(
            span["votes"], F.lit(model.vote_weights), lambda vote, weight: vote * weight
        )
        bias = F.lit(model.kind_weights)[span["kind_number"]]
        bias += F.lit(model.length_weights)[_length_bin(span)]
        vote_logit = F.aggregate(terms, bias, lambda acc, term: acc + term)
        neighbour_logit = F.aggregate(
            F.when(F.forall(span["votes"], lambda vote: vote == 0), span["neighbours"]),
            F.lit(model.unvoted_bias),
            lambda acc, bucket: acc + neighbour_weights[bucket],
        )
        logit = F.coalesce(neighbour_logit, vote_logit)
        return span.withField("score", 1 / (1 + F.exp(-logit)))

    def to_output_struct(span: Column) -> Column:
        kind = F.lit(list(PII_PATTERNS))[span["kind_number"]].alias("kind")
        return F.struct(
            kind, *(span[name].alias(name) for name in ("start", "end", "score"))
        )

    pii_spans = F.filter(
        F.transform(candidate_spans, add_score),
        lambda span: F.coalesce(span["valid"], span["score"] >= min_score),
    )
    return F.transform(pii_spans, to_output_struct)


def find_personal_data(docs: DataFrame, min_score: float = 0.75) -> DataFrame:
    """Return (doc_id, spans) for every row, using a model fitted on the same documents.

    Offsets are in code points and `end` is exclusive. Spans are ordered by start and then by kind.
    Spans of the same kind never overlap; spans of different kinds may. A null or empty text has no
    spans. Duplicate rows and rows with a null doc_id each contribute to the fit and get an output
    row. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    candidates_df = ScratchDir(docs.sparkSession, "pii-candidates").keep(
        docs.select("doc_id", candidates("text").alias("candidates"))
    )
    return candidates_df.select(
        "doc_id",
        spans(F.col("candidates"), fit(candidates_df), min_score).alias("spans"),
    )
