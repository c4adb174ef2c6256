"""Tests for model version registration, promotion, cleanup and lineage."""

import json
import math

import pytest

from plylake.operators import lineage
from plylake.plans import registry
from tests.support import at, rows, table

ALIAS_COLUMNS = ("model", "alias", "version")


def assign(lake, *assignments):
    events = [
        dict(zip(ALIAS_COLUMNS, assignment, strict=True), seq=seq, set_at=at(seq))
        for seq, assignment in enumerate(assignments)
    ]
    lake.alias_events.append(table(lake.spark, "alias_events", events))


def make_arena_games(model, results, first_id=0, challenger=2):
    pairing = {
        "kind": "arena",
        "model": model,
        "champion": challenger - 1,
        "challenger": challenger,
    }
    return [
        pairing | {"game_id": n, "result": result}
        for n, result in enumerate(results, start=first_id)
    ]


def create_finished_runs_df(spark, *run_ids):
    epochs = [{"epoch": 0, "loss": 1, "checkpoint_uri": "u"}]
    run = {"model": "m", "status": "FINISHED", "epochs": epochs}
    return table(
        spark, "training_runs", [run | {"run_id": run_id} for run_id in run_ids]
    )


def test_eleven_wins_in_twenty_promote_challenger_idempotently(spark, lake):
    assignments = [
        (model, *role)
        for model in "ab"
        for role in (("champion", 1), ("challenger", 2))
    ]
    assign(lake, *assignments, ("a", "Champion", 1), ("c", "challenger", 5))
    games = make_arena_games("a", ["1-0"] * 11 + ["0-1"] * 9)
    games += make_arena_games("b", ["1-0", "1/2-1/2"] * 2, first_id=50)
    lake.engine_games.append(table(spark, "engine_games", games))

    decisions = registry.evaluate_challengers(lake)
    assert rows(decisions, "model", "promoted") == [
        ("a", True),
        ("b", False),
        ("c", False),
    ]
    assert rows(lake.table("reports/models_without_pairing").read()) == [("c", None, 5)]
    aliases = rows(lake.aliases.read())
    assert [row[:3] for row in aliases] == [
        ("a", "Champion", 1),
        ("a", "challenger", 2),
        ("a", "champion", 2),
        ("b", "challenger", 2),
        ("b", "champion", 1),
        ("c", "challenger", 5),
    ]
    registry.evaluate_challengers(lake)
    assert rows(lake.aliases.read()) == aliases


def test_runs_are_registered_once_after_highest_historical_version(spark, lake):
    assign(lake, ("m", "staging", 7), ("m", "staging", None), ("m", "champion", 3))
    runs = create_finished_runs_df(spark, "b", "a")
    assert rows(registry.register_pending_runs(lake, runs)) == [
        ("m", 8, "a", "u", False),
        ("m", 9, "b", "u", True),
    ]
    assert rows(registry.register_pending_runs(lake, runs)) == []
    assert rows(lake.aliases.read(), *ALIAS_COLUMNS) == [
        ("m", "challenger", 9),
        ("m", "champion", 3),
    ]
    pointers = [
        json.loads(text) for (text,) in rows(lake.model_versions.read(), "pointer_json")
    ]
    assert pointers == [{"minio_checkpoint_uri": "u"}] * 2


def test_registration_recovers_from_failure_before_alias_assignment(
    spark, lake, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(registry, "assign_aliases", None)
        registry.register_pending_runs(lake, create_finished_runs_df(spark, "a"))
    registry.register_pending_runs(lake, create_finished_runs_df(spark, "a"))
    assert rows(lake.model_versions.read(), "version", "run_id") == [(1, "a")]
    assert rows(lake.aliases.read(), *ALIAS_COLUMNS) == [("m", "challenger", 1)]


def test_malformed_pointer_blocks_folder_deletion_and_is_reported(spark, lake):
    assign(lake, ("m", "champion", 1))
    # The truncated JSON pointers are synthetic test data.
    versions = [
        {"model": "m", "version": version, "pointer_json": "{"} for version in (1, 2)
    ]
    lake.model_versions.append(table(spark, "model_versions", versions))
    objects = table(
        spark, "store_objects", [{"path": "game-lake/models/m/TorchTrainer_x/a"}]
    )
    assert rows(registry.plan_cleanup(lake, objects), "name", "action") == [
        ("1", "keep"),
        ("2", "delete"),
        ("TorchTrainer_x", "keep"),
    ]
    assert rows(lake.table("reports/unreadable_pointers").read()) == [("m", 1, "{")]


def test_lineage_traces_700_generations_to_deleted_root(spark, lake):
    version_numbers = range(1, 701)
    assign(lake, *[("m", "champion", n) for n in range(701)])
    versions = [
        {"model": "m", "version": n, "created_at": at(n)} for n in version_numbers
    ]
    games = [
        game
        for n in version_numbers
        for game in make_arena_games("m", ["1-0"], n, challenger=n)
    ]
    registry_dfs = table(spark, "model_versions", versions), lake.alias_events.read()
    assert rows(lineage.model_lineage(*registry_dfs)) == [
        ("m", n, n - 1, n, 0) for n in version_numbers
    ]
    ratings = lineage.elo_progression(
        *registry_dfs, table(spark, "engine_games", games)
    )
    elo_gain = 400 * math.log10(3)
    assert rows(ratings, "version", "elo") == [
        (n, pytest.approx(1500 + n * elo_gain)) for n in version_numbers
    ]
