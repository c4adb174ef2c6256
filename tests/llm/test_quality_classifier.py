import itertools
import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plylake.llm import quality_classifier, queries
from plylake.llm.quality_classifier import (
    FactorisationMachine,
    SparseFeatures,
    TrainingConfig,
)
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import rows, read_rows

SAMPLE_FEATURES = SparseFeatures(
    np.array([0, 2, 3, 5, 1, 2]), np.array([1, -2, 0.5, 1, 3, 1.0]), np.array([4, 2])
)


def make_random_model() -> FactorisationMachine:
    rng = np.random.default_rng(1)
    return FactorisationMachine(
        0.3, rng.normal(size=6) / 3, rng.normal(size=(6, 3)) / 3
    )


def reference_score(
    model: FactorisationMachine, indices: np.ndarray, values: np.ndarray
) -> float:
    features = list(zip(indices, values, strict=True))
    logit = model.bias + sum(model.weights[i] * x for i, x in features)
    for (i, x), (j, y) in itertools.combinations(features, 2):
        logit += model.factors[i] @ model.factors[j] * x * y
    return 1 / (1 + np.exp(-logit))


def test_linear_time_score_matches_pairwise_reference():
    model = make_random_model()
    expected = reference_score(
        model, SAMPLE_FEATURES.indices[:4], SAMPLE_FEATURES.values[:4]
    )
    assert model.probabilities(SAMPLE_FEATURES)[0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    model = make_random_model()

    def log_loss() -> float:
        positive, negative = model.probabilities(SAMPLE_FEATURES)
        return -(np.log(positive) + np.log(1 - negative)) / 2

    _, active_features, gradients = model.gradient(
        SAMPLE_FEATURES, np.array([1.0, 0.0])
    )
    for column, parameters in enumerate([model.weights, *model.factors.T]):
        for row, feature in enumerate(active_features):
            loss_before = log_loss()
            parameters[feature] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[row, column], abs=1e-4
            )


def test_learns_pairwise_word_interactions():
    texts = pa.array(["red sun", "red ice", "wet sun", "wet ice"])
    features = quality_classifier.featurize(
        texts, pa.array([[]] * 4, pa.list_(pa.int64()))
    )
    labels = np.array([1, 0, 0, 1])
    model = quality_classifier.fit_adagrad(
        [(features, labels)], TrainingConfig(factor_rate=0.3)
    )
    assert model.probabilities(features) == pytest.approx(labels, abs=0.1)


def test_handles_edge_case_rows(spark):
    docs = [
        (n, random_text(60, n).replace(" ", "$$$ " if n % 2 else " "))
        for n in range(60)
    ]
    docs += [
        (60, None),
        (61, ""),
        (62, random_text(200_000, 1)),
        (None, random_text(60, 2)),
        docs[1],
    ]
    input_df = with_conflicting_columns(documents(spark, docs))
    labels = [(n, 1 - n % 2) for n in range(40)] + [
        (0, 1),
        (41, None),
        (None, 1),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, label int")
    model = quality_classifier.fit(
        input_df, labels, ["source"], TrainingConfig(max_rows=30, steps=100)
    )
    scores = rows(
        input_df.select("doc_id", quality_classifier.quality_score(input_df, model))
    )
    assert len(scores) == len(docs) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert [scores_by_id[n] > 0.5 for n in range(60)] == [n % 2 == 0 for n in range(60)]
    assert scores_by_id[60] == scores_by_id[61] and scores_by_id[None] == pytest.approx(
        scores_by_id[2]
    )

    untrained_model = quality_classifier.fit(input_df, labels.limit(0))
    assert set(
        rows(
            input_df.select(quality_classifier.quality_score(input_df, untrained_model))
        )
    ) == {(0.5,)}


def test_training_runs_at_least_one_full_epoch():
    empty_metadata = pa.array([[]], pa.list_(pa.int64()))
    features = [
        quality_classifier.featurize(pa.array([f"w{n}"]), empty_metadata)
        for n in range(20)
    ]
    model = quality_classifier.fit_adagrad(
        [(row, np.ones(1)) for row in features], TrainingConfig(steps=2)
    )
    assert all(model.weights[row.indices[-1]] > 0 for row in features)


def test_training_sample_respects_max_bytes(spark):
    # Identical texts have the same size, so a byte limit is equivalent to a row limit.
    text = random_text(5000, 1)
    empty_metadata = pa.array([[]], pa.list_(pa.int64()))
    bytes_per_row = 8 * len(
        quality_classifier.featurize(pa.array([text]), empty_metadata).indices
    )
    docs_df = documents(spark, [text] * 30)
    labels_df = spark.range(30).selectExpr("id AS doc_id", "id / 30 AS label")
    byte_limited, row_limited, unlimited = (
        quality_classifier.fit(
            docs_df, labels_df, training=TrainingConfig(steps=5, **limit)
        ).weights
        for limit in ({"max_bytes": 8 * bytes_per_row - 1}, {"max_rows": 7}, {})
    )
    assert np.array_equal(byte_limited, row_limited) and not np.array_equal(
        byte_limited, unlimited
    )


def test_query_scores_match_pairwise_reference(spark, tmp_path, monkeypatch):
    texts = {
        n: random_text(n, n).replace(" ", "$ " if n % 2 else " ") for n in range(40)
    }
    docs_df = documents(spark, [*texts.items(), (None, "no id")])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(40).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    score_spy = mock.Mock(wraps=quality_classifier.quality_score)
    monkeypatch.setattr(quality_classifier, "quality_score", score_spy)
    result = queries.factorisation_quality_scores(spark, str(tmp_path)).collect()
    rows_by_id = {row.doc_id: row for row in result}
    model = score_spy.call_args.args[1]
    assert rows_by_id[None].held_out is False

    metadata_hashes = quality_classifier._hash_metadata(docs_df, model.metadata)
    for doc_id, text, metadata in docs_df.select(
        "doc_id", "text", metadata_hashes
    ).collect():
        indices, values, _ = quality_classifier.featurize(
            pa.array([text]), pa.array([metadata])
        )
        assert rows_by_id[doc_id].score == pytest.approx(
            reference_score(model, indices, values), abs=1e-5
        )


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = rows(queries.factorisation_quality_scores(spark, medium_dir))
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    held_out_ids = {
        doc_id for doc_id, *_ in scores if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id, held_out, *_ in scores if held_out} == held_out_ids
    assert (
        np.mean(
            [
                labels[doc_id] == pred
                for doc_id, held_out, _, pred in scores
                if held_out and doc_id in labels
            ]
        )
        > 0.97
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out_ids)}
        for doc_id, label in labels.items()
    ]
    masked_docs = [
        row | {"lang": "xx", "source": "xx"}
        for row in read_rows(medium_dir, "documents")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(masked_docs[::-1]), tmp_path / "documents.parquet"
    )
    rerun_scores = rows(queries.factorisation_quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rerun_scores] == pytest.approx(
        [row[2] for row in scores], abs=1e-6
    )
