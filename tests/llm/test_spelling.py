"""Test spelling variant detection against a brute-force reference. All words are synthetic test data."""

import itertools
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plylake.llm import spelling
from plylake.llm.queries import read_corpus_table
from plylake.llm.spelling import GroupingConfig
from plylake.scratch import ScratchDir
from tests.llm.corpus import (
    ascii_lower,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, read_rows


def is_one_edit_apart(word: str, other: str) -> bool:
    if word == other or abs(len(word) - len(other)) > 1:
        return False
    prefix_len = len(commonprefix([word, other]))
    return (
        word[prefix_len + (len(word) >= len(other)) :]
        == other[prefix_len + (len(other) >= len(word)) :]
    )


def expected_spelling_variants(
    texts: list[str | None], config: GroupingConfig
) -> list[tuple]:
    raw_counts = Counter(
        word for text in texts for word in re.findall("[a-zÀ-ÿ]+", ascii_lower(text))
    )
    counts = {
        word: n
        for word, n in raw_counts.items()
        if len(word) >= config.min_length and n >= config.min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda x: (-counts[x], x))
        for word, others in neighbors.items()
        if others
    }
    parent = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= config.dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parent[word]) if word in parent else word

    return rows(
        [
            (
                x,
                parent.get(x),
                find_root(x),
                counts[x],
                len(neighbors[x]),
                counts.get(parent.get(x)),
            )
            for x in counts
        ]
    )


def create_word_counts_df(spark, words):
    return spark.createDataFrame([(word, 1) for word in words], "word string, n bigint")


@given(
    st.dictionaries(st.integers(0, 9), st.integers(0, 5), min_size=5), st.integers(1, 3)
)
def test_pivots_are_minimum_weight_disjoint_bigrams(weights, num_pivots):
    disjoint_sets = [
        pivots
        for pivots in itertools.combinations(sorted(weights), num_pivots)
        if all(right - left > 1 for left, right in itertools.pairwise(pivots))
    ]
    costs = {pivots: sum(map(weights.get, pivots)) for pivots in disjoint_sets}
    assert costs[spelling.select_min_weight_pivots(weights, num_pivots)] == min(
        costs.values()
    )


@pytest.mark.parametrize(
    ("letters", "tile_words"),
    [("ab", 1024), ("ab", 5), ("aaaaaabé", 1024), ("aš\n😀", 7)],
)
def test_finds_all_one_edit_pairs_with_repeated_bigrams(spark, letters, tile_words):
    rng = random.Random(letters)
    words = {"".join(rng.choices(letters, k=rng.randint(4, 13))) for _ in range(1200)}
    with ScratchDir(spark, "test") as scratch:
        actual = rows(
            spelling.find_near_words(
                create_word_counts_df(spark, words), scratch, tile_words
            )
        )
    assert len(actual) > 1000
    assert actual == sorted(
        (x, y, 1) for x in words for y in words if is_one_edit_apart(x, y)
    )


def test_skewed_bucket_is_split_into_tiles(spark):
    suffixes = map("".join, itertools.product("ab", repeat=12))
    words_df = create_word_counts_df(
        spark, [f"mnopqrstuvwxyz{suffix}" for suffix in suffixes]
    )
    with ScratchDir(spark, "test") as scratch:
        for join_side_df in spelling.build_candidate_tiles(
            words_df, scratch, tile_words=256
        ):
            assert (
                join_side_df.groupBy("bucket")
                .agg(F.count_distinct("word").alias("n"))
                .where("n = 4096")
                .count()
            )
            tile_sizes_df = join_side_df.groupBy(
                "bucket", "pivot_stripe", "prefix_stripe"
            ).count()
            assert tile_sizes_df.agg(F.max("count")).first()[0] < 1.3 * 256


def test_candidate_pair_count_is_bounded(spark):
    words = {word for word in random_text(30_000, 1).split() if len(word) >= 6}
    with ScratchDir(spark, "test") as scratch:
        pivots_df, prefixes_df = spelling.build_candidate_tiles(
            create_word_counts_df(spark, words), scratch
        )
        assert pivots_df.join(prefixes_df, "bucket").count() < 20 * len(words)


def test_resolves_canonical_forms_with_ties_thresholds_and_chains(spark):
    counts = {
        **{"marble": 3125, "marbles": 625, "garbles": 125, "garbled": 25, "warbled": 5},
        **{"planet": 25, "planes": 25, "planed": 5},
        **{"silver": 24, "solver": 5, "salver": 4, "sliver": 5},
        **{"Éclair": 5, "éclair": 25, "clair": 99},
    }
    texts = [f"{word}," * count for word, count in counts.items()]
    assert rows(spelling.find_spelling_variants(documents(spark, texts))) == [
        ("garbled", "garbles", "marble", 25, 2, 125),
        ("garbles", "marbles", "marble", 125, 2, 625),
        ("marble", None, "marble", 3125, 1, None),
        ("marbles", "marble", "marble", 625, 2, 3125),
        ("planed", "planes", "planes", 5, 2, 25),
        ("planes", None, "planes", 25, 2, None),
        ("planet", None, "planet", 25, 2, None),
        ("silver", None, "silver", 24, 1, None),
        ("sliver", None, "sliver", 5, 0, None),
        ("solver", None, "solver", 5, 1, None),
        ("warbled", "garbled", "marble", 5, 1, 25),
        ("Éclair", "éclair", "éclair", 5, 1, 25),
        ("éclair", None, "éclair", 25, 1, None),
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "a" * 30_000
    docs = [
        *[(1, None), (2, ""), (3, "12 3"), (None, "WINTER-winter")],
        *[(4, "winter")] * 3,
        (5, "winters " * 200_000),
        (6, f"{long_word} " * 25 + f"{long_word[:77]}b{long_word[77:]} " * 5),
    ]
    input_df = with_conflicting_columns(documents(spark, docs)).selectExpr(
        "*", "1 word", "2 n"
    )
    actual = rows(spelling.find_spelling_variants(input_df))
    assert actual == expected_spelling_variants(
        [text for _, text in docs], GroupingConfig()
    )
    assert [(count, parent_count) for *_, count, _, parent_count in actual] == [
        (25, None),
        (5, 25),
        (5, 200_000),
        (200_000, None),
    ]


def test_empty_or_null_input_produces_no_rows(spark):
    assert rows(spelling.find_spelling_variants(documents(spark, []))) == []
    assert rows(spelling.group_variants(create_word_counts_df(spark, [None] * 9))) == []


@pytest.mark.parametrize("setting", [{"min_length": 3}, {"dominance": 1}])
def test_rejects_config_that_allows_too_few_pivots_or_cycles(setting):
    with pytest.raises(ValueError, match="at least 4"):
        GroupingConfig(**setting)


def test_corpus_variant_groups_match_brute_force(spark, small_dir):
    config = GroupingConfig(min_length=6, min_count=3, dominance=2)
    actual = rows(
        spelling.find_spelling_variants(
            read_corpus_table(spark, small_dir, "documents"), config
        )
    )
    assert actual == expected_spelling_variants(
        [doc["text"] for doc in read_rows(small_dir, "documents")], config
    )
    assert any(parent not in (None, root) for _, parent, root, *_ in actual)
