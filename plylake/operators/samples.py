"""Training samples: the move vocabulary, state encodings and game chunking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake.functions import features
from plylake.kernels import encoding
from plylake.operators import replay
from plylake.operators.numbering import with_row_number
from plylake.operators.ranges import TASK_BYTES, partition_by_file_ranges
from plylake.runtime import ship_package
from plylake.scratch import ScratchDir

GAMES_PER_CHUNK = 100

# Estimated bytes of a game's samples. The recorded ply_count is capped to limit implausible values.
_SAMPLE_BYTES_EXPR = (
    f"{encoding.STATE_CELLS + 8} * greatest(least(coalesce(ply_count, 80), 10000), 1)"
)


def build_action_vocabulary(spark: SparkSession) -> DataFrame:
    """Return all 4,408 moves as (policy, uci) rows. The fixed size makes it safe to broadcast."""
    uci_names = F.split(F.lit(" ".join(encoding.UCI_NAMES.to_pylist())), " ")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(uci_names).alias("policy", "uci")
    )


def with_policy(moves: DataFrame) -> DataFrame:
    """Add `policy`: the id of the `uci` move, or null if it is not in the vocabulary."""
    return moves.join(
        F.broadcast(build_action_vocabulary(moves.sparkSession)), "uci", "left"
    )


def _with_encoded_state(
    df: DataFrame,
    output_col: str,
    return_type: str,
    encode: Callable[[np.ndarray], pa.Array],
) -> DataFrame:
    """Add `output_col` by encoding each row's state, read from `board` or `packed_state`."""
    has_board = "board" in df.columns
    to_states = encoding.states_of_boards if has_board else encoding.states_of_packed

    @F.arrow_udf(return_type)
    def encode_udf(source: pa.Array) -> pa.Array:
        return encode(to_states(source))

    ship_package(df.sparkSession)
    return df.withColumn(
        output_col, encode_udf("board" if has_board else "packed_state")
    )


def with_state(df: DataFrame) -> DataFrame:
    """Add `state`: the dense encoding of all 768 cells, one byte each."""
    return _with_encoded_state(
        df,
        "state",
        "binary",
        lambda cells: encoding.from_byte_matrix(cells, pa.binary()),
    )


def with_sparse_state(df: DataFrame) -> DataFrame:
    """Add `state_ones`: the indices of the nonzero cells, in ascending order."""
    return _with_encoded_state(df, "state_ones", "array<int>", encoding.set_cells)


def with_chunk(
    games: DataFrame, scratch: ScratchDir, chunk_size: int = GAMES_PER_CHUNK
) -> DataFrame:
    """Add `chunk`, which numbers consecutive groups of `chunk_size` games ordered by game_id."""
    numbered_games = with_row_number(games, ["game_id"], scratch)
    return numbered_games.selectExpr(
        "* EXCEPT (row_number)", f"row_number div {chunk_size} AS chunk"
    )


def build_chunked_samples(
    games: DataFrame,
    scratch: ScratchDir,
    chunk_size: int = GAMES_PER_CHUNK,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return one row per game with its chunk and its sample arrays: boards, policies and values.

    A chunk's games are contiguous within one partition, which yields about `task_bytes` of samples.
    Only start positions and main lines are shuffled, before the replay makes the rows many times
    larger.
    """
    keep_cols = ["game_id", "year", "month", "score"]
    setups = replay.extract_game_setups(
        replay.with_score(games), [*keep_cols, "ply_count"]
    )
    partitioned_setups = partition_by_file_ranges(
        setups,
        "game_id",
        chunk_size,
        _SAMPLE_BYTES_EXPR,
        scratch,
        task_bytes=task_bytes,
    )
    # The low 33 bits of monotonically_increasing_id() are the row index within the partition.
    row_index_expr = f"first_row + monotonically_increasing_id() % {1 << 33}"
    chunked_setups = partitioned_setups.withColumn(
        "chunk", F.expr(f"({row_index_expr}) div {chunk_size}")
    )
    replayed_games = replay.replay(
        chunked_setups,
        [*keep_cols, "chunk"],
        ["plies", "bad_token", "boards", "policies"],
    )
    first_ply_value = features.score_for_side(F.col("score"), F.col("white_starts"))
    return replayed_games.withColumn("score", first_ply_value).selectExpr(
        "* EXCEPT (score, white_starts)",
        "transform(policies, (policy, ply) -> float(if(ply % 2 = 0, score, -score))) AS values",
    )
