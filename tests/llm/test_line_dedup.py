import hashlib
import string

import duckdb
import pyarrow as pa
import pytest

from plylake.llm import line_dedup, queries, queries_sql
from tests.llm.corpus import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, read_rows

LONG_LINE = "y" * 400_000
MANY_LINES = "\n".join(f"line number {number}" for number in range(30_000))

# Input rows with their expected (n_lines, n_dropped, kept_text). None means the text is unchanged.
CASES = [
    ((1, "Shared first line\nshared first line\nnine char"), (3, 0, None)),
    (
        (2, " \tSHARED FIRST LINE\r\nown line\nnine char\n"),
        (4, 1, "own line\nnine char\n"),
    ),
    ((3, "shared first line\nshared first line"), (2, 2, "")),
    ((4, "twice in one text\ntwice in one text"), (2, 0, None)),
    ((5, None), (1, 0, "")),
    ((6, ""), (1, 0, "")),
    ((7, "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ\nñññññññññ😀"), (3, 0, None)),
    ((8, "ééééééééé\néééééééééé\nñññññññññ😀"), (3, 1, "ééééééééé\néééééééééé")),
    ((9, "a repeated row\nshared first line"), (2, 1, "a repeated row")),
    ((9, "a repeated row\nshared first line"), (2, 1, "a repeated row")),
    ((9, "shared first line\na repeated row"), (2, 1, "a repeated row")),
    ((None, "shared first line\ntwice in one text"), (2, 0, None)),
    ((10, f"{LONG_LINE}\n{MANY_LINES}"), (30_001, 0, None)),
    ((11, f"{MANY_LINES}\n\nend\n{LONG_LINE}"), (30_003, 30_001, "\nend")),
    ((12, "\u00a0shared first line"), (1, 0, None)),
]


@pytest.mark.parametrize("max_filter_bytes", [line_dedup.MAX_FILTER_BYTES, 1])
def test_handles_edge_case_rows_regardless_of_bloom_filter_size(
    spark, max_filter_bytes
):
    docs_df = with_conflicting_columns(documents(spark, [row for row, _ in CASES]))
    expected = [
        (doc_id, n_lines, n_dropped, text if kept_text is None else kept_text)
        for (doc_id, text), (n_lines, n_dropped, kept_text) in CASES
    ]
    assert rows(line_dedup.deduplicate_lines(docs_df, 10, max_filter_bytes)) == rows(
        expected
    )


def test_candidates_have_few_false_positives_and_no_false_negatives(spark):
    texts = [
        "\n".join(
            [
                f"pair number {doc_id % 200}",
                *(random_text(4, 50 * doc_id + n) for n in range(50)),
            ]
        )
        for doc_id in range(400)
    ]
    candidates = rows(
        line_dedup.suspected_lines(documents(spark, texts).repartition(7)), "line"
    )
    assert candidates.count((0,)) == 400
    assert len(candidates) - 400 < 0.02 * 400 * 50


@pytest.mark.parametrize(
    ("repeats", "max_filter_bytes"), [(10, 1 << 16), (100, line_dedup.MAX_FILTER_BYTES)]
)
def test_unique_lines_do_not_saturate_broadcast_filter(
    spark, repeats, max_filter_bytes
):
    line_expr = f"concat('line ', n, ' of ', if(n < {repeats}, id % 500, id))"
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id",
        f"array_join(transform(sequence(0, 999), n -> {line_expr}), '\\n') AS text",
    )
    candidates_df = line_dedup.suspected_lines(
        docs_df, max_filter_bytes=max_filter_bytes
    )
    n_duplicates, n_candidates = candidates_df.selectExpr(
        f"count_if(line < {repeats})", "count(*)"
    ).first()
    assert n_duplicates == 1000 * repeats
    assert n_candidates - n_duplicates < 0.004 * 1000 * (1000 - repeats)


def test_drop_repeated_lines_rewrites_text_and_drops_emptied_documents(spark):
    docs = ["a shared line", "a shared line\nown é", "a shared line\n ", None, ""]
    input_df = with_conflicting_columns(documents(spark, docs))
    deduplicated_df = line_dedup.drop_repeated_lines(input_df)
    assert rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (0, "a shared line", 13),
        (1, "own é", 5),
        (3, None, None),
        (4, "", 0),
    ]
    assert_columns_preserved(deduplicated_df, input_df)


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.LINE_DEDUP_SQL))
    assert rows(queries.bloom_line_dedup(spark, medium_dir)) == rows(expected)


def test_query_matches_python_reference(spark, medium_dir):
    first_doc_by_line, expected = {}, []
    for doc in sorted(
        read_rows(medium_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        doc_id = doc["doc_id"]
        lines = doc["text"].split("\n")
        kept_lines = []
        for line in lines:
            key = ascii_lower(line.strip(string.whitespace))
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        digest = hashlib.sha256("\n".join(kept_lines).encode()).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(kept_lines), digest))
    assert rows(queries.bloom_line_dedup(spark, medium_dir)) == expected
