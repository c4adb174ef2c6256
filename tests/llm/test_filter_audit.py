"""Tests the filter audit against a brute-force run of every filter order, on synthetic texts."""

import itertools
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plylake.llm import filter_audit, queries, queries_sql
from tests.llm.corpus import (
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def failed_filters(doc: tuple, docs: list[tuple]) -> set[str]:
    doc_id = doc[0]
    text = doc[1] or ""
    words = split_words(doc[1])
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and other_id is not None
    ]
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": doc_id is not None and doc_id > min(same_text_ids),
    }
    return {letter for letter, failed in failures.items() if failed}


def brute_force_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = ({x[0] for x in labels if x[n] == 1} - {None} for n in (1, 2))
    evaluated = [(doc[2] or "", doc[0], failed_filters(doc, docs)) for doc in docs]
    result = []
    for part in {part for part, *_ in evaluated}:
        part_docs, steps = [doc[1:] for doc in evaluated if doc[0] == part], []
        for order in map("".join, itertools.permutations("ABCDE")):
            remaining, already_removed = part_docs, []
            for step, letter in enumerate(order, start=1):
                removed = [doc for doc in remaining if letter in doc[1]]
                remaining = [doc for doc in remaining if letter not in doc[1]]
                redundant = sum(letter in failures for _, failures in already_removed)
                unique = sum(failures == {letter} for _, failures in part_docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                already_removed = already_removed + removed
        shapley = {
            x: sum(row[3] for row in steps if row[0][row[1] - 1] == x) for x in "ABCDE"
        }
        result += [(part, *row, shapley[row[0][row[1] - 1]]) for row in steps]
    return rows(result)


def make_numbered_words(count: int) -> str:
    return " ".join(f"w{n}" for n in range(count))


def test_all_failure_masks_and_edge_cases_match_brute_force(spark):
    texts = [
        (random_text(10 if is_short else 100, 1) + " ") * 3 * is_repetitive
        + random_text(10 if is_short else 200, 2) * (not is_repetitive)
        + "X" * 99 * has_uppercase
        + "|" * has_symbol
        for is_short, is_repetitive, has_uppercase, has_symbol in itertools.product(
            [0, 1], repeat=4
        )
    ]
    at_threshold = [
        make_numbered_words(199),
        make_numbered_words(200),
        f"{make_numbered_words(100)}\v" * 2,
        "A" + "😀" * 49,
    ]
    past_threshold = [
        f"{make_numbered_words(100)} " * 2 + "w0",
        "A" + "é" * 48,
        "a\xa0" * 300,
        "a A a A",
    ]
    texts += texts + at_threshold + past_threshold + [None, "", random_text(100_000, 3)]
    docs = [
        (n, text, ["web", "web", "", None, "books"][n % 5])
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[0],
        docs[16],
        (None, texts[0], "web"),
        (None, "new", "web"),
        (99, "new", "web"),
    ]
    docs += [(0, "same id, other text", "books")]
    labels = [(n, n % 2, int(n % 3 == 0)) for n in range(30)]
    labels += [(1, 0, 1), (1, 1, 0), (31, None, None), (None, 1, 1), (500, 1, 1)]
    assert len({frozenset(failed_filters(doc, docs)) for doc in docs}) == 32

    input_df = with_conflicting_columns(
        documents(spark, [(*doc[:2], "en", doc[2]) for doc in docs])
    )
    input_df = input_df.selectExpr(
        "*", "1 AS part", "2 AS mask", "3 AS words", "4 AS quality"
    )
    result = filter_audit.audit_filters(
        input_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert rows(result) == brute_force_audit(docs, labels)


def test_supports_custom_rules_and_group_column(spark):
    docs = documents(
        spark, [(1, "a", "en"), (2, "a", "en"), (3, "a b", "en"), (4, "", "en")]
    )
    rules = {"s": F.get("words", 0) == F.col("text")}
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    result = filter_audit.audit_filters(
        docs, labels, rules, copy_filter="'", part="lang"
    )
    assert rows(
        result, "part", "filter_order", "step", "kept", "removed", "shapley"
    ) == [
        ("en", "'s", 1, 3, 1, 1),
        ("en", "'s", 2, 2, 1, 3),
        ("en", "s'", 1, 2, 2, 3),
        ("en", "s'", 2, 2, 0, 1),
    ]
    for invalid_rules in (
        {"E": "true"},
        {"long name": "true"},
        dict.fromkeys("abcdefgh", "true"),
    ):
        with pytest.raises(ValueError, match="letter"):
            filter_audit.audit_filters(docs, labels, invalid_rules)


def test_group_count_is_not_capped_by_cte_recursion_row_limit(spark, settings):
    settings("spark.sql.cteRecursionRowLimit", "1000")
    mask_counts = spark.range(200).selectExpr(
        "string(id) AS part",
        "3 AS mask",
        "1L AS documents",
        "0L AS good",
        "0L AS toxic",
    )
    totals = filter_audit.evaluate_filter_orders(mask_counts, "ABCDE").selectExpr(
        "count(*)", "sum(removed)"
    )
    assert tuple(totals.first()) == (200 * 600, 200 * 120)


def test_duplicate_texts_do_not_cause_partition_skew(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text", "'web' AS source"
    )
    masks = filter_audit.compute_failure_masks(docs)
    partition_stats = masks.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("count_if(mask >= 16)")
    )
    _, row_counts, duplicate_counts = zip(*partition_stats.collect(), strict=True)
    assert max(row_counts) < 1.2 * 24_000 / 8 and sum(duplicate_counts) == 7999


def test_empty_input_returns_no_rows(spark):
    labels = spark.createDataFrame([(1, 1, 1)], LABELS_SCHEMA)
    assert rows(filter_audit.audit_filters(documents(spark, []), labels)) == []


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(queries_sql.FILTER_STEPS_SQL))
    result = queries.filter_interaction_audit(spark, medium_dir).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert rows(result) == rows(expected) != []
