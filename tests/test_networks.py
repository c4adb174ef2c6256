"""Tests for network training, and for scoring against a NumPy reference implementation."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from plylake.layout import BUCKET
from plylake.models import trainer
from plylake.models.exported import OnnxModel
from plylake.models.network import DenseNetwork, load_networks
from plylake.operators import scoring, tracking
from plylake.operators.feed import FeedSettings
from plylake.plans import generation, registry
from plylake.plans import training as jobs
from plylake.plans.stages import StageError
from plylake.queries import registry_sql, training
from plylake.sources import shards, store
from plylake.sources.lake import Lake
from plylake.sources.tables import load
from tests import slow_chess
from tests.support import (
    assert_same_rows,
    files_in,
    load_reference_shards,
    write_files,
    rows,
    run_sql,
    make_shard_arrays,
    serialize_shard,
    read_rows,
    table,
)

REGISTRY_TABLES = ("model_weights", "model_versions", "alias_events")


def load_reference_network(data_dir: str, alias: str):
    """Return a function mapping a state's nonzero indices to policy log-probabilities and value."""
    aliases = run_sql(data_dir, registry_sql.RESOLVE_MODEL_ALIAS).to_pylist()
    (path,) = [
        x["weights_path"]
        for x in aliases
        if (x["model"], x["alias"]) == ("main_net", alias)
    ]
    layers = defaultdict(list)
    for unit in sorted(
        read_rows(data_dir, "model_weights"), key=lambda unit: unit["unit"]
    ):
        if unit["weights_path"] == path:
            layers[unit["layer"]].append([*unit["weights"], unit["bias"]])
    hidden_layer, policy_head, value_head = (
        np.array(layers[name]) for name in ("hidden", "policy", "value")
    )

    def forward(active_indices):
        hidden = np.append(
            np.maximum(hidden_layer[:, [*active_indices, -1]].sum(axis=1), 0), 1
        )
        logits = policy_head @ hidden
        return logits - np.logaddexp.reduce(logits), math.tanh(value_head[0] @ hidden)

    return forward


def compute_reference_losses(data_dir: str, alias: str) -> list[tuple]:
    network = load_reference_network(data_dir, alias)
    losses = []
    for path, (_, samples) in load_reference_shards(data_dir).items():
        for index, (state, policy, value) in enumerate(samples or []):
            log_probs, pred_value = network(np.flatnonzero(state))
            loss_terms = -log_probs[policy], (pred_value - value) ** 2
            losses.append((alias, path, index, *loss_terms, sum(loss_terms)))
    return losses


def plain_epoch_loss(losses: list[tuple]) -> tuple:
    batches = defaultdict(list)
    for _, path, index, *loss_values in losses:
        batches[path, index // 8].append(loss_values)
    means = np.mean([np.mean(batch, axis=0) for batch in batches.values()], axis=0)
    return losses[0][0], len(batches), len(losses), *means


@pytest.fixture
def exported_lake(spark, tmp_path, small_dir) -> Lake:
    return Lake(spark, str(tmp_path / BUCKET), export=small_dir)


def test_position_scores_match_reference(spark, small_dir):
    network = load_reference_network(small_dir, "champion")
    expected = set()
    for row in read_rows(small_dir, "selfplay_positions"):
        log_probs, value = network(slow_chess.encode_board(row["board"]))
        expected.add(
            (
                row["game_id"],
                row["ply"],
                log_probs.argmax(),
                math.exp(log_probs.max()),
                value,
            )
        )
    assert_same_rows(training.score_positions(spark, small_dir), list(expected))


def test_scores_edge_case_boards_with_custom_model_and_large_tied_logits(
    spark, awkward_dir
):
    def model(states):
        return (
            np.tile([0, 5000, 5000], (len(states), 1)),
            states.sum(axis=(1, 2, 3)) / 32,
        )

    scored_df = training.score_positions(spark, awkward_dir, model)
    assert set(rows(scored_df, "best_policy", "best_prob", "pred_value")) == {
        (1, 0.5, piece_count / 32) for piece_count in (0, 1, 31, 32)
    }


def _encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protobuf message. Each field tag, integer and length must fit in one byte."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += bytes([field_number << 3 | 2, len(payload)]) + payload
    return encoded


def test_scores_positions_with_onnx_model(spark):
    pytest.importorskip("onnxruntime")
    float_tensor_type = (2, _encode_protobuf((1, _encode_protobuf((1, 1)))))
    axes_attribute = _encode_protobuf((1, "axes"), (8, 1)) + b"\xa0\x01\x07"
    graph = _encode_protobuf(
        (1, _encode_protobuf((1, "x"), (2, "l"), (4, "Flatten"))),
        (
            1,
            _encode_protobuf(
                (1, "l"), (2, "v"), (4, "ReduceMean"), (5, axes_attribute)
            ),
        ),
        (2, "cells as logits"),
        (11, _encode_protobuf((1, "x"), float_tensor_type)),
        *[(12, _encode_protobuf((1, name), float_tensor_type)) for name in "lv"],
    )
    model = OnnxModel(
        _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))
    )
    scored_df = scoring.score_positions(spark.sql("SELECT '..N' AS board"), model)
    assert rows(scored_df) == [pytest.approx((66, math.e / (math.e + 767), 1 / 768))]


def test_sample_and_epoch_losses_match_reference(spark, small_dir):
    champion, challenger = (
        compute_reference_losses(small_dir, x) for x in ("champion", "challenger")
    )
    assert_same_rows(training.sample_losses(spark, small_dir), champion + challenger)
    assert_same_rows(
        training.epoch_loss(spark, small_dir),
        [*map(plain_epoch_loss, (champion, challenger))],
    )


def test_out_of_range_policy_index_has_null_loss(lake):
    arrays = make_shard_arrays(3) | {"policies": np.array([-1, 4671, 4672])}
    write_files(lake.shards, {"a.npz": serialize_shard(**arrays)})
    samples_df = shards.select_samples(shards.decode(shards.list_shards(lake)))
    losses_df = scoring.compute_sample_losses(samples_df, {"x": DenseNetwork()})
    checks_df = losses_df.selectExpr(
        "sample_index", "loss IS NOT NULL", "value_loss >= 0"
    )
    assert rows(checks_df.toArrow()) == [
        (0, False, True),
        (1, True, True),
        (2, False, True),
    ]


def test_epoch_loss_is_mean_of_batch_means(spark):
    losses_df = spark.createDataFrame(
        [
            ("a", "p", index, loss, 0.0, loss)
            for index, loss in enumerate([1.0, 1.0, 4.0, None])
        ],
        ["alias", "path", "sample_index", *scoring.LOSS_COLUMNS],
    )
    assert rows(scoring.compute_epoch_loss(losses_df, ["a", "b"], batch_size=2)) == [
        ("a", 2, 3, 2.5, 0.0, 2.5),
        ("b", 0, 0, math.inf, math.inf, math.inf),
    ]


@pytest.mark.parametrize(
    "bad", ["NULL", "slice(weights, 1, 31)", "transform(weights, w -> NULL)"]
)
def test_skips_network_with_incomplete_weights(spark, small_dir, bad):
    weights_df, *other_dfs = (load(spark, small_dir, name) for name in REGISTRY_TABLES)
    corrupted_df = weights_df.selectExpr(
        "* EXCEPT (weights)", f"if(unit = 99, {bad}, weights) AS weights"
    )
    assert load_networks(corrupted_df.dropna(), *other_dfs) == {}


def test_missing_network_yields_no_scores(spark, awkward_dir):
    assert rows(training.score_positions(spark, awkward_dir)) == []
    assert (
        rows(training.epoch_loss(spark, awkward_dir), "samples", "loss")
        == [(0, math.inf)] * 2
    )


def test_gradients_match_finite_differences():
    network = DenseNetwork()
    rng = np.random.default_rng(0)
    network.vector = network.vector + rng.normal(0, 0.05, network.vector.shape)
    states, policies, values = make_shard_arrays(5).values()
    policies[0] = 9999
    batch = states.astype(float), policies, values
    gradients = network.parts(network.loss_and_gradient(*batch)[1])
    for name, param in network.parts(network.vector).items():
        perturbation = rng.normal(0, 1e-7, param.shape)
        param += perturbation
        loss_plus = sum(network.loss_and_gradient(*batch)[0][:2])
        param -= 2 * perturbation
        loss_minus = sum(network.loss_and_gradient(*batch)[0][:2])
        param += perturbation
        expected = pytest.approx((loss_plus - loss_minus) / 2, rel=1e-4, abs=1e-13)
        assert np.vdot(gradients[name], perturbation) == expected, name


def test_adam_step_matches_reference_formula():
    state, weights, m, v = np.zeros((3, 4)), 0, 0, 0
    for step, gradient in enumerate(
        np.random.default_rng(0).normal(size=(6, 4)) * 1e-7, start=1
    ):
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        trainer.adam_step(state, gradient, step, 0.01)
    np.testing.assert_allclose(state[0], weights)


def test_train_challenger_reduces_loss_and_registers_model_once(
    small_dir, exported_lake
):
    lake = exported_lake
    shards_df = shards.filter_shards(exported_lake.store_objects.read())
    _, batch_count, sample_count, *_, initial_loss = plain_epoch_loss(
        compute_reference_losses(small_dir, "champion")
    )
    epochs = rows(jobs.train_challenger(lake, shards_df, "new", FeedSettings()))
    assert [row[:3] for row in epochs] == [
        (epoch, batch_count, sample_count) for epoch in range(5)
    ]
    losses = [row[3] for row in epochs]
    assert 0 < losses[4] < min(losses[0], initial_loss)
    assert [row[4] for row in epochs] == [loss == min(losses) for loss in losses]

    assert rows(jobs.train_challenger(lake, shards_df, "new", FeedSettings())) == epochs
    (run,) = lake.own_runs.read().collect()
    assert (run.params["learning_rate"], run.metrics["final_loss"]) == (
        "0.0001",
        losses[4],
    )
    ((version,),) = rows(lake.model_versions.read_appended(), "version")
    assert rows(lake.alias_events.read_appended(), "alias", "version") == [
        ("challenger", version)
    ]

    registry_tables = (lake.model_weights, lake.model_versions, lake.alias_events)
    networks = load_networks(
        *(registry_table.read() for registry_table in registry_tables), ["challenger"]
    )
    losses_df = scoring.compute_sample_losses(
        shards.select_samples(shards.decode(shards_df)), networks
    )
    assert (
        scoring.compute_epoch_loss(losses_df, ["challenger"]).first().loss < losses[4]
    )


def test_training_starts_from_random_weights_without_champion(spark, awkward_dir):
    losses = dict(rows(training.train_challenger(spark, awkward_dir), "epoch", "loss"))
    assert math.log(4672) < losses[4] < losses[0] < math.log(4672) + 1


def test_training_raises_without_usable_shards(lake):
    write_files(lake.shards, {"a.npz": b""})
    with pytest.raises(ValueError, match="no shard is usable"):
        jobs.train_challenger(lake, shards.list_shards(lake), "new", FeedSettings())
    assert not lake.model_versions.exists()


def test_sample_with_out_of_range_policy_still_contributes_value_loss(lake):
    arrays = make_shard_arrays(9) | {
        "policies": np.full(9, 9999),
        "values": np.r_[np.ones(8), np.nan],
    }
    write_files(lake.shards, {"a.npz": serialize_shard(**arrays)})
    epochs_df = jobs.train_challenger(
        lake, shards.list_shards(lake), "new", FeedSettings(epochs=1)
    )
    expected_mse = np.mean((DenseNetwork()(arrays["states"][:8])[1] - 1) ** 2)
    assert rows(epochs_df) == [(0, 2, 9, pytest.approx(expected_mse, rel=1e-5), True)]
    assert lake.own_runs.read().first().metrics["flawed_samples"] == 9


def test_tracks_failed_and_finished_runs(spark, small_dir):
    failed_run, finished_run = rows(
        training.training_run_tracking(spark, small_dir).drop("run_id")
    )
    assert failed_run == (1, "FAILED", 4, 8, 0.0001, 5, 0, None, None, None, None)
    assert finished_run[:7] == (2, "FINISHED", 4, 8, 0.0001, 5, 5)
    loss, policy_loss, value_loss, version = finished_run[7:]
    assert min(
        policy_loss, value_loss
    ) > 0 and policy_loss + value_loss == pytest.approx(loss)
    registry_rows = read_rows(small_dir, "model_versions") + read_rows(
        small_dir, "alias_events"
    )
    assert version == 1 + max(
        row["version"] or 0 for row in registry_rows if row["model"] == "main_net"
    )


def test_lake_with_custom_name_tracks_runs_and_retains_challenger_on_cleanup(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "mine"))
    settings = FeedSettings(epochs=1)
    original_fit, statuses = trainer.fit, []

    def record_status_and_fit(*args):
        statuses.append(rows(lake.tracked_runs(), "run_id", "status")[-1])
        return original_fit(*args)

    monkeypatch.setattr(trainer, "fit", record_status_and_fit)
    with pytest.raises(trainer.NoTrainingDataError):
        jobs.train_challenger(lake, shards.list_shards(lake), "a", settings)
    write_files(lake.shards, {"a.npz": serialize_shard(**make_shard_arrays(9))})
    for run_id in "bc":
        jobs.train_challenger(lake, shards.list_shards(lake), run_id, settings)

    assert statuses == [(run_id, "RUNNING") for run_id in "abc"]
    latest_runs_df = tracking.summarize_latest_runs(lake.tracked_runs()).where(
        "end_time > start_time"
    )
    assert rows(latest_runs_df, "position", "status") == [
        (1, "FINISHED"),
        (2, "FINISHED"),
        (3, "FAILED"),
    ]
    assert rows(tracking.loss_curves(lake.tracked_runs()), "run_id") == list(
        zip("bbcc")
    )
    assert rows(
        registry.plan_cleanup(lake, store.list_model_objects(lake)), "name", "action"
    ) == [
        ("1", "delete"),
        ("2", "keep"),
        ("TorchTrainer_b", "delete"),
        ("TorchTrainer_c", "keep"),
    ]


def test_retains_only_best_and_latest_checkpoints(lake):
    checkpoints = jobs.get_checkpoint_manager(lake, "m", "run")
    history = []
    for epoch, loss in enumerate([3.0, 1.0, 1.0, 2.0, 4.0]):
        history.append(trainer.EpochReport(epoch, 1, 1, loss))
        checkpoints.save(np.full((3, 2), epoch), history)
    expected_files = {
        "checkpoint_000001/state.npy",
        "checkpoint_000004/state.npy",
        "progress.json",
    }
    assert files_in(checkpoints.folder).keys() == expected_files
    assert checkpoints.restore_best(DenseNetwork()).vector.tolist() == [1, 1]


def test_resumed_run_matches_uninterrupted_run(lake):
    write_files(
        lake.shards,
        {
            f"{n}.npz": serialize_shard(**make_shard_arrays(17 * n, n))
            for n in (1, 2, 3)
        },
    )

    def train(run_id, epochs):
        network = DenseNetwork()
        settings = FeedSettings(epochs=epochs, workers=3)
        feed = jobs.publish_feed(lake, shards.list_shards(lake), settings)
        history = trainer.fit(
            network,
            feed,
            settings,
            jobs.get_checkpoint_manager(lake, "m", run_id),
            0.01,
        )
        return [report.loss for report in history], network.vector.tobytes()

    train("stopped", epochs=1)
    losses, weights = train("whole", epochs=3)
    assert train("stopped", epochs=3) == (losses, weights)
    assert losses[2] < losses[0] - 1


def test_generation_resumes_from_failed_stage_and_waits_for_arena_results(
    exported_lake, monkeypatch
):
    lake = exported_lake
    settings = FeedSettings(epochs=1)
    with pytest.raises(StageError) as exc_info:
        generation.run_generation(lake, "g", replace(settings, window=0))
    assert exc_info.value.stage == "train challenger"

    monkeypatch.setattr(generation.selfplay, "export_selfplay", None)
    export_stage, train_stage, eval_stage = sorted(
        generation.run_generation(lake, "g", settings).collect()
    )
    assert [row.status for row in (export_stage, train_stage, eval_stage)] == [
        "done",
        "done",
        "waiting",
    ]
    assert train_stage.samples > export_stage.samples > 0

    monkeypatch.setattr(generation.training, "train_challenger", None)
    pairing = {
        "model": "main_net",
        "champion": eval_stage.champion,
        "challenger": eval_stage.challenger,
    }
    challenger_win = pairing | {"game_id": -1, "kind": "arena", "result": "1-0"}
    lake.engine_games.append(table(lake.spark, "engine_games", [challenger_win]))
    assert rows(generation.run_generation(lake, "g", settings), "step", "promoted")[
        2
    ] == (3, True)
    aliases = rows(lake.aliases.read(), "model", "alias", "version")
    assert ("main_net", "champion", eval_stage.challenger) in aliases


def test_generation_decides_promotion_from_recorded_arena_results(spark, small_dir):
    *_, eval_stage = stages = sorted(
        training.generation_cycle(spark, small_dir).collect()
    )
    assert [row.status for row in stages] == ["done"] * 3
    pairing = {
        "model": "main_net",
        "champion": eval_stage.champion,
        "challenger": eval_stage.challenger,
    }
    won_by_game = {
        game["game_id"]: game["result"]
        == ("0-1" if game["challenger_white"] is False else "1-0")
        for game in read_rows(small_dir, "challenger_games")
        if game.items() >= pairing.items()
    }
    assert (eval_stage.games, eval_stage.win_rate) == (
        len(won_by_game),
        sum(won_by_game.values()) / len(won_by_game),
    )
    assert eval_stage.promoted == (eval_stage.win_rate >= 0.55)
