"""Material-based position evaluation from the perspective of the side to move.

The model is a least-squares fit on saturating functions of the material balance. Positions with
the same material are aggregated first, so the fit runs on weighted means, not individual plies.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.scratch import ScratchDir

# Standard piece values, in pawns.
PIECE_VALUES = {"P": 1, "N": 3, "B": 3, "R": 5, "Q": 9}

_INPUT_COLUMNS = ["balance", "material", "white_to_move"]
_FEATURES_EXPR = """array(
    tanh(balance / 2), tanh(balance / 6), tanh(balance / 15), balance / (material + 4),
    tanh(balance / 6) * material / 78, material / 78, if(white_to_move, 1D, -1D))"""


def _material(pieces: str) -> Column:
    counts = (
        f"octet_length(board) - octet_length(replace(board, '{piece}', ''))"
        for piece in pieces
    )
    terms = zip(counts, PIECE_VALUES.values(), strict=True)
    return F.expr(" + ".join(f"({count}) * {value}" for count, value in terms))


def _with_inputs(positions: DataFrame) -> DataFrame:
    pieces = "".join(PIECE_VALUES)
    white = _material(pieces)
    black = _material(pieces.lower())
    sign = F.expr("if(white_to_move, 1, -1)")
    return positions.withColumns(
        {"balance": (white - black) * sign, "material": white + black}
    )


def _feature_vector() -> Column:
    return array_to_vector(F.expr(_FEATURES_EXPR))


def fit(positions: DataFrame, path: str) -> None:
    """Fit a model on (board, white_to_move, value) and save it to `path`, which must not exist."""
    spark = positions.sparkSession
    # King vs. king is a draw. This row also keeps the training set non-empty if there are no games.
    bare_kings = spark.range(1, numPartitions=1).selectExpr(
        "0", "0", "true", "float(0)"
    )
    training_df = (
        _with_inputs(positions)
        .select(*_INPUT_COLUMNS, "value")
        .union(bare_kings)
        .groupBy(*_INPUT_COLUMNS)
        .agg(F.expr("avg(value) AS label"), F.expr("count(*) AS plies"))
    )
    with ScratchDir(spark, "value-model") as scratch:
        estimator = LinearRegression(weightCol="plies", solver="normal", regParam=0.001)
        estimator.fit(
            scratch.keep(training_df).withColumn("features", _feature_vector())
        ).save(path)


def predict(positions: DataFrame, path: str) -> DataFrame:
    """Add `pred_value`, clipped to [-1, 1], using the model saved at `path`."""
    model = LinearRegressionModel.load(path)
    scored_df = model.transform(
        _with_inputs(positions).withColumn("features", _feature_vector())
    )
    return scored_df.selectExpr(
        *positions.columns, "least(greatest(prediction, -1), 1) AS pred_value"
    )
