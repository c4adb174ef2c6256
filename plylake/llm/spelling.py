"""Group spelling variants: rare words at edit distance 1 from a much more frequent word.

Candidate pairs come from the pivotal prefix filter (Deng, Li and Feng, 2014). Bigrams are sorted
globally, rarest first. A word's prefix is its first three bigrams in that order, and its pivots are
two non-overlapping prefix bigrams. A single edit leaves at least one pivot intact, so in a matching
pair, the word whose prefix ends earlier in the order has a pivot in the other word's prefix.

The edit is on one side of that pivot. Measured from the opposite end, the pivot has the same
position and preceding letters in both words, and these constraints are part of the join key. A
pivot close to that end would still produce a large bucket, so the key also includes the unedited
half of the word. Buckets that remain skewed are split into tiles. There are no false negatives.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.llm.frames import join_salted
from plylake.llm.texts import make_text_udf
from plylake.scratch import ScratchDir

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
WORDS_PER_TILE = 1024

_NUM_PIVOTS = 2
_PREFIX_LENGTH = 3
# A pivot is at most the third occurrence of its bigram, and an edit adds at most two more before it.
_PREFIX_LENGTH_WITH_TIES = _PREFIX_LENGTH + 4
# Bigrams are counted by a 16-bit code. Latin-1 bigrams have distinct codes; others may collide,
# which affects their sort order but not the result.
_NUM_BIGRAM_CODES = 1 << 16
_POSITIONS_TYPE = pa.list_(pa.int32())
_SIGNATURE_TYPE = pa.struct(
    {"last": pa.int64(), "pivots": _POSITIONS_TYPE, "prefix": _POSITIONS_TYPE}
)


@dataclass(frozen=True)
class GroupingConfig:
    """Words need at least `min_length` code points and `min_count` occurrences to be included. A
    word is a variant of a neighbour (edit distance 1) that is at least `dominance` times as frequent.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5

    def __post_init__(self):
        if self.min_length <= _PREFIX_LENGTH or self.dominance <= 1:
            raise ValueError("min_length must be at least 4, and dominance above 1.")


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least `min_length` letters, lowercasing A-Z.

    Null or empty text yields no words. Duplicate rows and rows with a null doc_id are included.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{letters}{{{min_length},}}"), 0)
    lowercase_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    return docs.select("doc_id", F.explode(matches).alias("run")).selectExpr(
        "doc_id", f"if(run RLIKE '[A-Z]', {lowercase_expr}, run) AS word"
    )


def select_min_weight_pivots(
    weights: dict[int, int], num_pivots: int = _NUM_PIVOTS
) -> tuple[int, ...]:
    """Select `num_pivots` non-overlapping bigrams of minimum total weight from {position: weight}.

    Uses dynamic programming: best[i][k] is the optimal choice of k among the i leftmost bigrams.
    """
    best = [{0: (0, ())}]
    for position in sorted(weights):
        non_overlapping = best[-2] if position - 1 in weights else best[-1]
        choices = dict(best[-1])
        for size, (weight, chosen) in non_overlapping.items():
            extended = weight + weights[position], (*chosen, position)
            choices[size + 1] = min(extended, choices.get(size + 1, extended))
        best.append(choices)
    return best[-1][num_pivots][1]


def _compute_signature(
    word: str, bigram_counts: Sequence[int]
) -> tuple[int, tuple[int, ...], list[int]]:
    """Return the sort key of the last prefix bigram, the pivot positions and the prefix positions."""
    codes = (
        (256 * ord(x) + ord(y)) % _NUM_BIGRAM_CODES
        for x, y in zip(word, word[1:], strict=False)
    )
    bigrams = (
        (bigram_counts[code] * _NUM_BIGRAM_CODES + code, pos)
        for pos, code in enumerate(codes)
    )
    rarest = heapq.nsmallest(_PREFIX_LENGTH_WITH_TIES, bigrams)
    last_key, _ = rarest[_PREFIX_LENGTH - 1]
    pivots = select_min_weight_pivots(
        {pos: key // _NUM_BIGRAM_CODES for key, pos in rarest[:_PREFIX_LENGTH]}
    )
    return last_key, pivots, [pos for key, pos in rarest if key <= last_key]


def _with_signatures(words_df: DataFrame) -> DataFrame:
    bigrams_df = words_df.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)(?=(..))")))
    )
    code = F.expr(f"(256 * ascii(col) + ascii(right(col, 1))) % {_NUM_BIGRAM_CODES}")
    counts = dict(bigrams_df.groupBy(code).count().collect())
    broadcast_counts = words_df.sparkSession.sparkContext.broadcast(
        [counts.get(x, 0) for x in range(_NUM_BIGRAM_CODES)]
    )

    def compute_signatures(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_signature(x, broadcast_counts.value) for x in batch.to_pylist()],
            _SIGNATURE_TYPE,
        )

    schema = "last bigint, pivots array<int>, prefix array<int>"
    signature = make_text_udf(words_df.sparkSession, compute_signatures, schema)("word")
    return words_df.withColumn("signature", signature).select(
        "word", "n", "signature.*"
    )


def _build_bucket_entries(
    signatures_df: DataFrame, positions_col: str, reach: int
) -> DataFrame:
    """Emit a `bucket` join key per bigram in `positions_col`, in both directions, for each length
    within `reach` of the word's. The key is a hash; collisions only add extra candidates.
    """
    both_directions = "stack(2, word, at, reverse(word), length(word) - 2 - at) AS (letters, position)"
    length = F.length("word")
    positions_df = (
        signatures_df.selectExpr("word", "n", "last", f"explode({positions_col}) AS at")
        .selectExpr("*", both_directions)
        .withColumn("size", F.explode(F.sequence(length - reach, length + reach)))
        .withColumn("half", F.expr("int(size div 2) + 1"))
    )
    # Words at edit distance 1 match either up to `half` or from `half` onwards.
    split_df = positions_df.selectExpr(
        "*",
        "explode(if(position + 2 < half, array(false, true), array(false))) AS edit_is_early",
    )
    unedited_part = """if(edit_is_early, left(letters, position + 2) || right(letters, size - half),
                   left(letters, greatest(position + 2, half)))"""
    return split_df.selectExpr(
        f"xxhash64(substr(letters, position + 1, 2), position, size, {unedited_part}) AS bucket",
        *("word", "n", "last"),
    )


def _assign_tiles(
    entries_df: DataFrame, skewed_buckets: DataFrame, salt_col: str, replica_col: str
) -> DataFrame:
    """Hash each entry to one `salt_col` stripe and replicate it across all `replica_col` stripes."""
    return entries_df.join(skewed_buckets, "bucket", "left").selectExpr(
        *entries_df.columns,
        f"pmod(xxhash64(word), coalesce({salt_col}s, 1)) AS {salt_col}",
        f"explode(sequence(0L, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
    )


def build_candidate_tiles(
    words_df: DataFrame, scratch: ScratchDir, tile_words: int = WORDS_PER_TILE
) -> tuple[DataFrame, DataFrame]:
    """Return the pivot and prefix sides of the candidate join on (bucket, pivot_stripe,
    prefix_stripe). Each side has at most about `tile_words` entries per join key."""
    signatures_df = scratch.keep(_with_signatures(words_df))
    pivots = _build_bucket_entries(signatures_df, "pivots", reach=1)
    prefixes = _build_bucket_entries(signatures_df, "prefix", reach=0)
    entries_df = pivots.selectExpr("bucket", "true AS is_pivot").union(
        prefixes.selectExpr("bucket", "false")
    )
    stripe_counts = entries_df.groupBy("bucket").agg(
        F.expr(
            f"greatest(ceil(count_if(is_pivot) / {tile_words}), 1) AS pivot_stripes"
        ),
        F.expr(
            f"greatest(ceil(count_if(NOT is_pivot) / {tile_words}), 1) AS prefix_stripes"
        ),
    )
    skewed_buckets = scratch.keep(
        stripe_counts.where("pivot_stripes * prefix_stripes > 1")
    )
    return (
        _assign_tiles(pivots, skewed_buckets, "pivot_stripe", "prefix_stripe"),
        _assign_tiles(prefixes, skewed_buckets, "prefix_stripe", "pivot_stripe"),
    )


def find_near_words(
    words_df: DataFrame, scratch: ScratchDir, tile_words: int = WORDS_PER_TILE
) -> DataFrame:
    """Return (word, near, near_n), in both directions, for word pairs at Levenshtein distance 1.
    `words_df` must hold distinct (word, n) rows, with words of at least four code points.
    """
    pivots, prefixes = build_candidate_tiles(words_df, scratch, tile_words)
    right_df = prefixes.withColumnsRenamed(
        {"word": "near", "n": "near_n", "last": "near_last"}
    )
    # Force a sort-merge join: Spark's size estimates ignore the fan-out per word, so it would broadcast.
    candidates_df = pivots.join(
        right_df.hint("merge"), ["bucket", "pivot_stripe", "prefix_stripe"]
    )
    verified_df = candidates_df.where(
        "(last < near_last OR last = near_last AND word < near) AND levenshtein(word, near, 1) = 1"
    )
    both_directions = (
        "stack(2, word, near, near_n, near, word, n) AS (word, near, near_n)"
    )
    return verified_df.selectExpr(both_directions).distinct()


def _resolve_roots(forms_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (word, root) for words that have a form, using pointer jumping. Each pass doubles the
    path length covered, and word counts grow geometrically along a chain, so few passes are needed.
    """
    edges = forms_df.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        updated_edges = join_salted(
            edges, next_hops, "root", spread_by="word"
        ).selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        edges, metrics = scratch.keep_measured(updated_edges, moves="count_if(moved)")
        if not metrics["moves"]:
            return edges.drop("moved")


def group_variants(
    occurrences_df: DataFrame, config: GroupingConfig = GroupingConfig()
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for the qualifying words in `occurrences_df`.

    n is the word's occurrence count and n_near its number of neighbours at edit distance 1. form is
    the most frequent neighbour (ties broken by code point order), provided it meets the dominance
    threshold; otherwise form and form_n are null. root is the end of the chain of forms, or the
    word itself if it has no form.

    Null words are dropped, long words are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    # A standalone length predicate would be pushed down and evaluated on every occurrence.
    is_eligible = (
        f"if(length(word) >= {config.min_length}, n, NULL) >= {config.min_count}"
    )
    word_counts = (
        occurrences_df.groupBy("word").agg(F.count("*").alias("n")).where(is_eligible)
    )
    is_dominant = f"-best.rarity >= {config.dominance} * n"
    with ScratchDir(occurrences_df.sparkSession, "spelling") as scratch:
        words_df = scratch.keep(word_counts)
        neighbour_stats = (
            find_near_words(words_df, scratch)
            .groupBy("word")
            .agg(
                F.expr("count(*) AS n_near"),
                F.expr("min(struct(-near_n AS rarity, near)) AS best"),
            )
        )
        forms_df = scratch.keep(
            words_df.join(neighbour_stats, "word", "left").selectExpr(
                "word",
                f"if({is_dominant}, best.near, NULL) AS form",
                "n",
                "coalesce(n_near, 0) AS n_near",
                f"if({is_dominant}, -best.rarity, NULL) AS form_n",
            )
        )
        variants_df = forms_df.join(
            _resolve_roots(forms_df, scratch), "word", "left"
        ).selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
        return ScratchDir(occurrences_df.sparkSession, "variants").keep(variants_df)


def find_spelling_variants(
    docs: DataFrame, config: GroupingConfig = GroupingConfig()
) -> DataFrame:
    """Extract words from each document's full text and group them with `group_variants`."""
    return group_variants(extract_words(docs, config.min_length), config)
