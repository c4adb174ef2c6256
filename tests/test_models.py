"""Tests for model accuracy on held-out games and error bounds of approximate aggregates."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from plylake.models import strength
from plylake.queries import models, positions, statistics
from plylake.queries.statistics_sql import TERMINATION_TYPE
from tests.support import export, rows, run_sql, read_rows, table

POINTS_BY_RESULT = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}
DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir"]


def fit_reference_ratings(games: list[dict]) -> list[tuple]:
    finished_games = [game for game in games if game["result"] in POINTS_BY_RESULT]
    matchups = [
        (g["white"].lower(), g["black"].lower(), POINTS_BY_RESULT[g["result"]])
        for g in finished_games
    ]
    matchups = [game for game in matchups if len(set(game[:2]) - {"?", ""}) == 2]
    players = sorted({name for game in matchups for name in game[:2]})
    design_matrix = np.array(
        [[(name == w) - (name == b) for name in players] for w, b, _ in matchups]
    )
    scores = np.array([game[2] for game in matchups])
    strengths = np.zeros(len(players))
    for _ in range(30):
        expected = 1 / (1 + np.exp(-design_matrix @ strengths))
        hessian = design_matrix.T * (
            expected * (1 - expected)
        ) @ design_matrix + np.eye(len(players))
        strengths -= np.linalg.solve(
            hessian, design_matrix.T @ (expected - scores) + strengths
        )
    points = scores @ (design_matrix > 0) + (1 - scores) @ (design_matrix < 0)
    ratings = 1500 + 400 * strengths / math.log(10)
    return list(
        zip(players, abs(design_matrix).sum(axis=0), points, ratings, strict=True)
    )


def assert_ratings_match_reference(ratings_df, data_dir):
    expected = fit_reference_ratings(read_rows(data_dir, "silver_games"))
    assert rows(ratings_df) == [
        (*row[:3], pytest.approx(row[3], abs=0.01)) for row in expected
    ]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_strength_fit_matches_reference_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_ratings_match_reference(
        models.player_strength_fit(spark, data_dir), data_dir
    )


def test_strength_fit_converges_with_skewed_game_counts(spark, tmp_path):
    rng = np.random.default_rng(0)
    games = [
        {
            "white": f"p{white * (n % 3 > 0)}",
            "black": f"p{black}",
            "result": [*POINTS_BY_RESULT][n % 7 % 3],
        }
        for n, (white, black) in enumerate(rng.integers(1, 200, (1500, 2)))
    ]
    data_dir = export(tmp_path, silver_games=games)
    assert_ratings_match_reference(
        models.player_strength_fit(spark, data_dir), data_dir
    )


def test_strength_fit_never_broadcasts_players_or_pairs(spark, monkeypatch, capsys):
    original_with_slope = strength._with_slope
    plans = []

    def capture_plan(df):
        df.collect()
        df.explain()
        plans.append(capsys.readouterr().out)
        return df

    monkeypatch.setattr(
        strength, "_with_slope", lambda *dfs: capture_plan(original_with_slope(*dfs))
    )
    games = [
        {"white": white, "black": black, "result": "1-0"}
        for white, black in ("ab", "bc")
    ]
    ratings_df = capture_plan(
        strength.fit_strengths(table(spark, "silver_games", games), tolerance=10)
    )
    assert rows(ratings_df, "player", "games", "points") == [
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 1, 0),
    ]
    assert len(plans) > 2
    assert all("isFinalPlan=true" in plan and "Broadcast" not in plan for plan in plans)


@pytest.mark.parametrize(("scale", "gain"), [("sf0.01", 0), ("sf0.1", 0.04)])
def test_outcome_model_beats_class_prior_baseline(spark, data_root, scale, gain):
    result_counts = Counter(
        game["result"]
        for game in read_rows(data_root / scale, "silver_games")
        if game["result"] in POINTS_BY_RESULT
        and min(game["white_elo"], game["black_elo"]) > 0
        and game["game_id"][-1] not in "01"
    )
    loss = baseline_loss = 0
    for _, result, *probs in rows(models.outcome_model(spark, str(data_root / scale))):
        assert min(probs) > 0 and sum(probs) == pytest.approx(1, abs=1e-9)
        loss -= math.log(probs[list(POINTS_BY_RESULT).index(result)])
        baseline_loss -= math.log(result_counts[result] / result_counts.total())
    assert loss < (1 - gain) * baseline_loss


@pytest.mark.parametrize(("scale", "gain"), [("sf0.01", 0.03), ("sf0.1", 0.10)])
def test_value_model_beats_zero_baseline(spark, data_root, scale, gain):
    predictions = (
        models.value_model(spark, str(data_root / scale)).toArrow().to_pandas()
    )
    assert predictions.pred_value.between(-1, 1).all()
    assert ((predictions.pred_value - predictions.value) ** 2).mean() < (1 - gain) * (
        predictions.value**2
    ).mean()


def test_move_model_accuracy_on_seen_and_unseen_positions(spark, medium_dir):
    plies = positions.game_positions(spark, medium_dir).toArrow().to_pandas()
    plies["position"] = plies.board + plies.white_to_move.astype(str)
    is_held_out = plies.game_id.str[-1].isin(["0", "1"])
    predictions = (
        models.move_model(spark, medium_dir)
        .toPandas()
        .merge(plies, validate="one_to_one")
    )
    assert len(predictions) == is_held_out.sum()
    assert predictions.seen.equals(
        predictions.position.isin(plies.position[~is_held_out])
    )
    assert predictions.groupby("position").pred_policy.nunique().max() == 1
    is_correct = predictions.pred_policy == predictions.policy
    assert is_correct.mean() >= 0.06
    assert is_correct[~predictions.seen].mean() >= 0.02


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (models.outcome_model, "result"),
        (models.value_model, "value"),
        (models.move_model, "policy"),
    ],
)
@pytest.mark.parametrize("training", [["", "2"], []], ids=["two games", "no game"])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path_factory, query, label, training
):
    def predict(result, last_move):
        game = {
            "white_elo": 1500,
            "black_elo": 999_999_999,
            "result": "1-0",
            "full_pgn": "e4 d5",
        }
        games = [
            game
            | {"game_id": "10", "result": result, "full_pgn": f"e4 d5 exd5 {last_move}"}
        ]
        games += [
            game | {"game_id": game_id, "time_control": game_id} for game_id in training
        ]
        data_dir = export(tmp_path_factory.mktemp("games"), silver_games=games)
        return rows(query(spark, data_dir).drop(label))

    baseline = predict("1-0", "Qxd5")
    assert baseline and all(value is not None for row in baseline for value in row)
    assert predict("0-1", "a6") == [pytest.approx(row) for row in baseline]


def _approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_distinct_players_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names_by_month = defaultdict(list)
    for game in read_rows(data_dir, "silver_games"):
        names_by_month[game["year"], game["month"]] += [
            game["white"].lower(),
            game["black"].lower(),
        ]
    expected, seen_players = [], set()
    for month, names in sorted(names_by_month.items()):
        seen_players |= (players := set(names) - {"?", ""})
        expected.append(
            (
                *month,
                len(names) // 2,
                _approx_count(len(players)),
                _approx_count(len(seen_players)),
            )
        )
    assert rows(statistics.distinct_players_approx(spark, data_dir)) == expected


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_quartiles_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    sql = f"SELECT {TERMINATION_TYPE}, ply_count, (white_elo + black_elo) / 2 FROM silver_games"
    for termination, ply_count, avg_elo in rows(run_sql(data_dir, sql)):
        groups[termination, "ply_count"].append(ply_count)
        groups[termination, "avg_elo"].append(avg_elo)
    estimates = rows(statistics.termination_quartiles_approx(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(x)) for key, x in groups.items()
    )
    for termination, measure, game_count, *quartiles in estimates:
        values = np.array(groups[termination, measure])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).sum() <= (quantile + 0.01) * game_count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * game_count - 1
