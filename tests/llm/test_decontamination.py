import random
import re

import pyarrow as pa
import pytest

from plylake.llm import decontamination, queries
from plylake.llm.decontamination import PassageIndex, MatchTolerance
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, read_rows


def folded(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passage: str, text: str) -> int:
    prev_row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        row = [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "c"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("tiny_limits", [False, True])
def test_passage_index_matches_brute_force_alignment(monkeypatch, tiny_limits):
    if tiny_limits:
        monkeypatch.setattr(decontamination, "_STRETCH_CHARS", 997)
        monkeypatch.setattr(decontamination, "_MAX_HITS", 10)
        monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", 3)
    rng = random.Random(5)

    def random_string(length: int) -> str:
        return "".join(rng.choices("abcd", k=length))

    items = [random_string(length) for length in (40, 40, 33, 20, 12)] + ["ab" * 20]
    texts = [
        random_string(rng.choice([0, 30]))
        + mutate_text(item, rng.randint(0, 11), rng)
        + random_string(n % 9)
        for n, item in enumerate(items * 25)
    ]
    tolerance = MatchTolerance(
        passage_chars=40, edit_percent=15, min_item_chars=10, q=4
    )
    result = (
        PassageIndex(pa.array(range(6)), items, tolerance)
        .leaks(pa.array(texts))
        .to_pylist()
    )
    distances = [[min_edit_distance(item, text) for item in items] for text in texts]
    expected = [
        [
            (n, edits)
            for n, edits in enumerate(row)
            if edits <= len(items[n]) * 15 // 100
        ]
        for row in distances
    ]
    assert [[(x["item_id"], x["edits"]) for x in leaks] for leaks in result] == expected
    assert 30 < sum(map(bool, expected)) < 140


@pytest.mark.parametrize("block_chars", [2_000_000, 400])
def test_handles_edge_case_rows_with_single_or_multiple_blocks(spark, block_chars):
    long_item = random_text(60, 1)
    short_item = f"Über {random_text(14, 2)}"
    filler = random_text(150_000, 3)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, None),
        (4, ""),
        (5, "yes"),
    ]
    items.append((None, random_text(20, 4)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = [
        *[
            (1, None),
            (2, ""),
            (3, "yes, no"),
            (4, long_item),
            (4, long_item),
            (4, "same id, clean"),
        ],
        (5, f"😀 é: {short_item.upper().replace(' ', ',\n  ')}!"),
        (
            6,
            f"{random_text(30, 5)} {' '.join(long_item.split()[10:17])} {random_text(30, 6)}",
        ),
        (7, f"{filler} {long_item[100:260]} and {short_item}"),
        *[(8, short_item[:45]), (9, short_item[45:]), (None, random_text(20, 4))],
    ]
    input_df = with_conflicting_columns(documents(spark, docs))
    result = decontamination.with_leaks(input_df, benchmark, block_chars=block_chars)
    leaks = rows(result.selectExpr("row.doc_id", "inline(leaks)"))
    assert [row[:2] for row in leaks] == [
        (4, 1),
        (4, 1),
        (5, 2),
        (7, 1),
        (7, 2),
        (None, None),
    ]
    assert leaks[0][2:] == (0, len(long_item), 0)
    assert leaks[2][2:] == (5, len(docs[6][1]) - 1, 0)
    assert docs[8][1][leaks[4][2] : leaks[4][3]] == short_item

    clean_df = decontamination.drop_contaminated(input_df, benchmark)
    assert [doc_id for (doc_id,) in rows(clean_df, "doc_id")] == [1, 2, 3, 4, 6, 8, 9]
    assert_columns_preserved(clean_df, input_df)
    assert decontamination.drop_contaminated(
        input_df, benchmark.limit(0)
    ).count() == len(docs)


def test_short_items_require_exact_match_on_word_boundaries(spark):
    items = [
        "What is the capital of Peru?",
        "秘鲁的首都是哪一座城市呢",
        "首都在哪",
        "2 + 2",
        "Lima",
    ]
    expected_by_text = {
        "Quiz: WHAT is the capital  of Peru? Discuss.": (0,),
        "Somewhat is the capital of Peru, what is the capital of Perugia, or of Pera": (),
        "请问秘鲁的首都是哪一座城市呢我不知道": (1,),
        "他问首都在哪里": (2,),
        "so 2+2 makes four": (3,),
        "so 12+2 and 2+21 do not": (),
        " lima! ": (4,),
        "a trip to Lima": (),
    }
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id bigint, text string"
    )
    result = decontamination.with_leaks(
        documents(spark, list(expected_by_text)), benchmark
    )
    assert (
        dict(rows(result.selectExpr("row.text", "leaks.item_id"))) == expected_by_text
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_dir
):
    items = [folded(row["text"]) for row in read_rows(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: folded(row["text"]) for row in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result = queries.benchmark_decontamination(spark, medium_dir)
    assert rows(result, "doc_id", "contaminated") == rows(expected)
    assert any(contaminated for _, contaminated in expected)
