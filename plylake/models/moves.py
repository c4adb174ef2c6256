"""Predict the move played in a position.

For positions that are frequent in the training games, the model predicts the most played move.
Otherwise it falls back to the pseudo-legal move whose pattern (piece, from-square, to-square,
captured piece) has the highest play rate: times played divided by times available.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.kernels import encoding, rules
from plylake.operators import book, replay, samples
from plylake.operators.book import POSITION
from plylake.relational import skew_aware_lookup
from plylake.runtime import Batches, extend_schema, map_batches
from plylake.scratch import write_with_metrics

# Minimum visit count for a position's most played move to be used as the prediction.
MIN_BOOK_VISITS = 2

# Pseudo-count that smooths each pattern's rate towards that of its (moving, captured) piece pair.
_PRIOR_OPPORTUNITIES = 20

# Axes: side to move, moving piece type, captured piece type or none, from-square, to-square.
_PATTERN_SHAPE = (2, 7, 7, 64, 64)
_NUM_PATTERNS = math.prod(_PATTERN_SHAPE)
_POSITIONS_PER_BATCH = 512

# Lookup tables by piece bitmask: piece type, and pattern id offset as the captured or moving piece.
_PIECE_TYPE_INDEX = np.array(
    [(bits & sum(rules.KINDS)).bit_length() for bits in range(256)]
)
_CAPTURED_PIECE_OFFSET = 64 * 64 * _PIECE_TYPE_INDEX
_MOVING_PIECE_OFFSET = (
    7 * 64 * 64 * (_PIECE_TYPE_INDEX + 7 * (np.arange(256) >= rules.COLOUR_BITS[1]))
)

_POLICY_TO_SQUARES = np.array(
    [64 * origin + target for origin, target, _ in encoding.MOVE_VOCABULARY]
)


def _iter_candidate_patterns(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (sorted row indices, pattern ids) for the pseudo-legal moves of a batch's positions."""
    board = rules.from_letters(encoding.to_letter_matrix(batch["board"]))
    side = 1 - batch["white_to_move"].to_numpy(zero_copy_only=False)
    positions = rules.Positions(
        board, side, np.zeros_like(side), np.full_like(side, -1)
    )
    for start in range(0, len(batch), _POSITIONS_PER_BATCH):
        chunk = positions.take(
            np.arange(start, min(start + _POSITIONS_PER_BATCH, len(batch)))
        )
        row, origin, target = rules.pseudo_legal_moves(chunk)
        piece, captured = (
            rules.piece_at(chunk.board, row, square) for square in (origin, target)
        )
        yield start + row, _MOVING_PIECE_OFFSET.take(
            piece
        ) + _CAPTURED_PIECE_OFFSET.take(captured) + 64 * origin + target


def _count_patterns(batches: Batches) -> Batches:
    opportunities, plays = np.zeros((2, _NUM_PATTERNS), np.int64)
    for batch in batches:
        played_squares = _POLICY_TO_SQUARES[batch["policy"].to_numpy()]
        for row, pattern in _iter_candidate_patterns(batch):
            np.add.at(opportunities, pattern, 1)
            np.add.at(plays, pattern[pattern & 4095 == played_squares[row]], 1)
    seen = np.flatnonzero(opportunities)
    yield pa.record_batch(
        {"pattern": seen, "chances": opportunities[seen], "taken": plays[seen]}
    )


def fit(games: DataFrame, path: str) -> None:
    """Fit on stored games and write the book and pattern tables under `path`, which must be new."""
    # Pack (visits, move id) into one sortable integer so that the argmax stays a hash aggregate.
    num_moves = len(encoding.MOVE_VOCABULARY)
    best_move_expr = (
        f"max(if(visits >= {MIN_BOOK_VISITS}, visits * {num_moves} + policy, NULL))"
    )
    visits = samples.with_policy(book.move_visits(games))
    book_df = visits.groupBy(*POSITION).agg(
        F.expr(f"int({best_move_expr} % {num_moves}) AS book_policy"),
        F.expr("sum(visits) AS all_visits"),
    )
    write_with_metrics(book_df, f"{path}/book")

    positions = replay.explode_labelled_positions(games).select(*POSITION, "policy")
    counts = map_batches(
        positions, _count_patterns, "pattern bigint, chances bigint, taken bigint"
    )
    totals = [F.sum(name).alias(name) for name in ("chances", "taken")]
    write_with_metrics(counts.groupBy("pattern").agg(*totals), f"{path}/patterns")


def _compute_pattern_rates(counts: pa.Table) -> np.ndarray:
    opportunities, plays = np.zeros((2, *_PATTERN_SHAPE))
    opportunities.flat[counts["pattern"].to_numpy()] = counts["chances"].to_numpy()
    plays.flat[counts["pattern"].to_numpy()] = counts["taken"].to_numpy()
    sum_kwargs = {"axis": (0, 3, 4), "keepdims": True}
    prior = plays.sum(**sum_kwargs) / (
        opportunities.sum(**sum_kwargs) + _PRIOR_OPPORTUNITIES
    )
    rates = (plays + _PRIOR_OPPORTUNITIES * prior) / (
        opportunities + _PRIOR_OPPORTUNITIES
    )
    return rates.astype(np.float32).ravel()


def _build_pattern_policy_lookup() -> np.ndarray:
    """Build the lookup table from pattern id to move id. Pawns always promote to a queen."""
    policies = np.zeros(_PATTERN_SHAPE, np.int32)
    for policy, (origin, target, promotion) in enumerate(encoding.MOVE_VOCABULARY):
        if not promotion:
            policies[..., origin, target] = policy
        elif promotion == "q" and target // 8 in (0, 7):
            policies[:, _PIECE_TYPE_INDEX[rules.PAWN], :, origin, target] = policy
    return policies.ravel()


def predict(positions: DataFrame, path: str) -> DataFrame:
    """Add `seen` and pred_policy to rows with board and white_to_move, using the model at `path`.

    The pattern rates are bounded by the board size, so they are shipped to every task. The book
    grows with the number of games, so it is joined, with hot keys (the most visited positions)
    handled separately to avoid skew.
    """
    spark = positions.sparkSession
    rates = _compute_pattern_rates(spark.read.parquet(f"{path}/patterns").toArrow())

    def predict_from_patterns(batches: Batches) -> Batches:
        policies = _build_pattern_policy_lookup()
        for batch in batches:
            best_policy = np.zeros(len(batch), np.int32)
            max_rate = np.zeros(len(batch), np.float32)
            for row, pattern in _iter_candidate_patterns(batch):
                np.maximum.at(max_rate, row, rates[pattern])
                is_best = rates[pattern] == max_rate[row]
                np.maximum.at(best_policy, row[is_best], policies[pattern[is_best]])
            yield batch.append_column("pattern_policy", pa.array(best_policy))

    schema = extend_schema(positions, positions.columns, "pattern_policy int")
    fallback_df = map_batches(positions, predict_from_patterns, schema)
    book_df = spark.read.parquet(f"{path}/book")
    return skew_aware_lookup(fallback_df, book_df, POSITION, "all_visits").selectExpr(
        *positions.columns,
        "found IS NOT NULL AS seen",
        "coalesce(found.book_policy, pattern_policy) AS pred_policy",
    )
