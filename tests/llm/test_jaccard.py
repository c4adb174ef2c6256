import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plylake.llm import jaccard, queries
from plylake.llm.components import connected_components, local_components
from plylake.llm.frames import join_salted
from plylake.scratch import ScratchDir
from tests.llm.corpus import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows, read_rows


def brute_force_clusters(
    docs: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = collections.defaultdict(set)
    for doc_id, text in docs:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] |= {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    shingles.pop(None, None)
    component, degrees = {doc_id: doc_id for doc_id in shingles}, collections.Counter()
    for left, right in itertools.combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees.update([left, right])
            low, high = sorted([component[left], component[right]])
            component = {
                doc: low if label == high else label for doc, label in component.items()
            }
    return sorted(
        (doc, len(shingles[doc]), component[doc], degrees[doc]) for doc in shingles
    )


def mutate_words(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = random_text(
            rng.randint(0, 2), rng.randrange(40)
        ).split()
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicates around the threshold, an edit chain, and texts sharing a template or footer."""
    rng = random.Random(3)
    footer = random_text(12, "footer")
    texts = [
        mutate_words(random_text(90, seed % 4), rng.randint(0, 3), rng)
        for seed in range(120)
    ]
    texts += itertools.accumulate(
        range(25), lambda acc, _: mutate_words(acc, 1, rng), initial=random_text(70, 9)
    )
    texts += [
        f"{random_text(size, 'template')} {random_text(3, n)}"
        for n in range(15)
        for size in (20, 60)
    ]
    texts += [f"{random_text(rng.randint(0, 6), seed)} {footer}" for seed in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "blocking"),
    [
        (4, 85, jaccard.Blocking()),
        (
            5,
            80,
            jaccard.Blocking(500, stripe_rows=7, hot_documents=9, max_hot_shingles=150),
        ),
    ],
)
def test_clusters_and_degrees_match_brute_force(spark, width, percent, blocking):
    docs = list(enumerate(make_near_duplicate_texts(), start=-20))
    clusters_df = jaccard.similarity_classes(
        documents(spark, docs), width, percent, blocking
    )
    expected = brute_force_clusters(docs, width, percent)
    assert rows(clusters_df) == expected
    assert len({degree for *_, degree in expected}) > 10


def test_clusters_without_degrees_match_brute_force(spark):
    docs = list(enumerate(make_near_duplicate_texts(), start=-20))
    blocking = jaccard.Blocking(
        500, stripe_rows=3, hot_documents=9, max_hot_shingles=150
    )
    clusters_df = jaccard.find_duplicate_clusters(
        documents(spark, docs), 5, 80, blocking
    )
    assert rows(clusters_df) == [row[:3] for row in brute_force_clusters(docs, 5, 80)]


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the input row count of each tiled matrix multiplication."""
    row_counts = []
    original_multiply = jaccard._multiply

    def counting_multiply(striped_df, percent):
        row_counts.append(striped_df.count())
        return original_multiply(striped_df, percent)

    monkeypatch.setattr(jaccard, "_multiply", counting_multiply)
    return row_counts


def test_degree_counting_scales_linearly_in_dense_cluster(spark, tile_rows):
    rng = random.Random(5)
    words = random_text(400, "base").split()
    # The base text is not in the corpus. Its truncated versions match only some of the edited copies.
    texts = [" ".join(words[:size]) for size in (361, 362, 363)]
    for size in (300, 600):
        while len(texts) < size:
            edits = {pos: f"edit{len(texts)}" for pos in rng.sample(range(400), 3)}
            edited_text = " ".join(
                edits.get(pos, word) for pos, word in enumerate(words)
            )
            texts += [edited_text] * rng.choice([1, 1, 1, 2])
        docs = list(enumerate(texts))
        blocking = jaccard.Blocking(stripe_rows=16)
        clusters_df = jaccard.similarity_classes(
            documents(spark, docs), 4, 85, blocking
        )
        assert rows(clusters_df) == brute_force_clusters(docs, 4, 85)
    assert 0 < tile_rows[1] < 2.5 * tile_rows[0] < 5 * 300


def test_clustering_scales_linearly_in_large_near_duplicate_group(spark, tile_rows):
    words = random_text(120, "base").split()
    edit_positions = itertools.combinations(range(5, 115, 5), 2)
    near_duplicates = [
        " ".join(f"edit{n}" if pos in pair else word for pos, word in enumerate(words))
        for n, pair in enumerate(edit_positions)
    ]
    # Most copies connect only via the base text. The last two texts share their block but match none of them.
    texts = [
        *near_duplicates,
        " ".join(words),
        " ".join(words[:60]),
        " ".join(words[:59]),
    ]
    docs = list(enumerate(texts))
    blocking = jaccard.Blocking(stripe_rows=8)
    clusters_df = jaccard.find_duplicate_clusters(
        documents(spark, docs), 5, 80, blocking
    )
    assert rows(clusters_df) == [row[:3] for row in brute_force_clusters(docs, 5, 80)]
    assert sum(tile_rows) < 8 * len(docs) < len(docs) ** 2 / 8 / 3


def test_handles_edge_case_rows(spark):
    long_text = random_text(150_000, "long")
    base_words = random_text(23, "base").split()
    docs = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, None)],
        *[
            (5, "Two Words"),
            (6, "two\x0bWORDS\r\n"),
            (7, "two words more"),
            (8, "É"),
            (9, "é"),
        ],
        *[(10, "a a a a a a"), (11, "a a a a"), (12, "a a a"), (13, "a\u00a0a a a")],
        *[
            (14, " ".join(base_words)),
            (15, " ".join(base_words[:20])),
            (16, " ".join(base_words[4:])),
        ],
        *[(17, long_text), (2**62, f"{long_text} end"), (18, "x" * 300_000)],
        *[
            (19, random_text(30, 1)),
            (19, random_text(30, 1)),
            (20, random_text(30, 1)),
            (None, random_text(30, 1)),
        ],
        *[
            (21, random_text(30, 2)),
            (21, random_text(32, 2)),
            (22, random_text(31, 2)),
            (23, "twice"),
            (23, "twice"),
        ],
    ]
    actual = rows(
        jaccard.similarity_classes(
            with_conflicting_columns(documents(spark, docs)), 4, 85
        )
    )
    assert actual == brute_force_clusters(docs, 4, 85)
    assert {(1, 0, 1, 0), (6, 1, 5, 1), (15, 17, 14, 1), (16, 16, 16, 0)} <= set(actual)


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = random_text(200, 1)
    docs = [
        (3, text),
        (3, text),
        (5, f"{text} more"),
        (4, random_text(200, 2)),
        (None, text),
        (6, None),
    ]
    input_df = with_conflicting_columns(documents(spark, docs))
    deduplicated_df = jaccard.drop_near_duplicates(input_df)
    assert rows(deduplicated_df, "doc_id") == [(3,), (4,), (6,), (None,)]
    assert_columns_preserved(deduplicated_df, input_df)


def test_query_matches_brute_force(spark, small_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert rows(queries.ngram_jaccard_join(spark, small_dir)) == brute_force_clusters(
        docs, 4, 85
    )


def test_connected_components_on_long_shuffled_path(spark):
    nodes = np.random.default_rng(0).permutation(60)
    assert not local_components(60, nodes[1:], nodes[:-1]).any()
    pairs = [(int(max(pair)), int(min(pair))) for pair in itertools.pairwise(nodes)]
    edges_df = spark.createDataFrame(
        [*pairs, (71, 70), (71, 70)], "high bigint, low bigint"
    )
    actual = rows(connected_components(edges_df, ScratchDir(spark, "test")))
    assert actual == [*((node, 0) for node in range(1, 60)), (71, 70)]


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    joined_df = join_salted(
        facts_df, facts_df.groupBy("key").count(), "key", spread_by="id"
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 0.25 * 30_000
