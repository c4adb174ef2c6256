"""Predict a game's result from pre-game features.

The model is a multinomial logistic regression on the rating difference, the players' average
rating and the time control. These features are bucketed, so the optimizer iterates over a bounded
number of weighted rows instead of over every game.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.functions import features
from plylake.scratch import ScratchDir

PROBABILITIES = {
    features.WHITE_WINS: "p_white",
    features.DRAW: "p_draw",
    features.BLACK_WINS: "p_black",
}

_INPUT_EXPRS = {
    "lead": "round(least(greatest(elo_diff, -1200), 1200), -1) / 400",
    "level": "round(least(white_elo + black_elo, 8000), -2) / 4000 - 1",
    "pace": """CASE WHEN contains(time_control, '/') THEN 3
                    ELSE round(ln(least(greatest(coalesce(
                        try_cast(substring_index(time_control, '+', 1) AS int), 300),
                        15), 7200) / 300)) END""",
}


def filter_rated_games(games: DataFrame) -> DataFrame:
    """Filter the feature table to finished games in which both players' ratings are known."""
    rated = games.where("white_elo > 0 AND black_elo > 0")
    return rated.where(features.is_finished(F.col("result")))


def _with_inputs(games: DataFrame) -> DataFrame:
    return games.withColumns({name: F.expr(sql) for name, sql in _INPUT_EXPRS.items()})


def _feature_vector() -> Column:
    return array_to_vector(F.expr("array(lead, abs(lead), level, pace)"))


def fit(games: DataFrame, path: str) -> None:
    """Fit the model on the output of `filter_rated_games` and save it to a new `path`."""
    counts = _with_inputs(games).groupBy(*_INPUT_EXPRS, "result").count()
    # Add one evenly matched game per result so that all three classes occur, even in tiny inputs.
    prior = games.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0.0)] * len(_INPUT_EXPRS),
        F.explode(F.lit(list(PROBABILITIES))),
        F.lit(1),
    )
    label = F.array_position(F.lit(list(PROBABILITIES)), F.col("result")) - 1
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=0.005, tol=1e-5
    )
    with ScratchDir(games.sparkSession, "outcome-model") as scratch:
        train_df = scratch.keep(counts.union(prior))
        estimator.fit(
            train_df.withColumns({"features": _feature_vector(), "label": label})
        ).save(path)


def predict(games: DataFrame, path: str) -> DataFrame:
    """Add p_white, p_draw and p_black using the model saved at `path`."""
    model = LogisticRegressionModel.load(path)
    scored = model.transform(
        _with_inputs(games).withColumn("features", _feature_vector())
    )
    return scored.withColumn("chances", vector_to_array("probability")).selectExpr(
        *games.columns,
        *[
            f"chances[{index}] AS {name}"
            for index, name in enumerate(PROBABILITIES.values())
        ],
    )
