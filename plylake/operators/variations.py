"""Compute principal variations: the sequence of most played moves from a position.

Traversing the opening book move by move would need one full join per ply. However, a position that
occurs only once has a single predecessor and successor, both in its own game. Each game is
therefore split at its junctions (the few positions that occur more than once), and the segments
between them become the edges of a much smaller graph. The traversal has two phases: edges are
joined into multi-edge strides, then strides are joined into full lines.

A game's boards are many times larger than its PGN text, so games are replayed twice: once to find
the junctions and once to extract their boards. No other board is ever stored or shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plylake.kernels import encoding, rules
from plylake.operators import replay
from plylake.runtime import estimate_partitions, use_small_batches
from plylake.scratch import ScratchDir

_OCCURRENCE_SCHEMA = "key bigint, game bigint, ply int, repeated boolean"
_JUNCTION_BOARD_SCHEMA = "white_starts boolean, ucis array<string>, junctions array<int>, boards array<string>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# 8 MiB of compressed PGN holds a few million plies, which a task can sort without spilling.
_TEXT_BYTES_PER_TASK = 8 << 20


def _hash_boards(boards: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(boards), np.uint64)
    for rank in np.ascontiguousarray(boards).view("<u8").T:
        hashes = (hashes ^ rank) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def _insert_final_boards(
    before_moves: np.ndarray, final: np.ndarray, plies: np.ndarray
) -> np.ndarray:
    """Insert each game's final board entry after its pre-move entries in the flattened array."""
    return np.insert(before_moves, np.cumsum(plies), final, axis=0)


def _game_start_offsets(plies: np.ndarray) -> np.ndarray:
    """Return each game's start offset in the output of `_insert_final_boards`."""
    return np.cumsum(plies + 1) - plies - 1


def _emit_occurrences(games: replay.ReplayedGames) -> pa.RecordBatch:
    """Emit one row per board occurrence, flagged `repeated` if the board recurs in this batch.

    A board's first occurrence uses its hash as the `key`, which is enough to match other batches.
    The rest are keyed by game ID to avoid skew on common boards such as the start position.
    """
    played, plies = games.played, games.played.plies
    hashes = _insert_final_boards(
        _hash_boards(played.boards()), _hash_boards(played.final.board), plies
    )
    _, first_indices, inverse_indices, counts = np.unique_all(hashes)
    game_ids = games.setups["game"].to_numpy().repeat(plies + 1)
    keys = game_ids.copy()
    keys[first_indices] = hashes[first_indices]
    ply = np.arange(len(game_ids)) - _game_start_offsets(plies).repeat(plies + 1)
    return pa.record_batch(
        {
            "key": keys,
            "game": game_ids,
            "ply": ply.astype(np.int32),
            "repeated": counts[inverse_indices] > 1,
        }
    )


def _find_junction_plies(
    pgns: DataFrame, min_occurrences: int, num_partitions: int
) -> DataFrame:
    """Return the plies at which each game reaches a junction. `min_occurrences` must be 1 or 2.

    Hash collisions are harmless: they only add junctions, which does not change any variation.
    """
    return (
        replay.map_replayed_games(pgns, ["game"], _emit_occurrences, _OCCURRENCE_SCHEMA)
        .repartition(num_partitions, "key")
        .withColumn("count", F.expr("count(*) OVER (PARTITION BY key)"))
        .where(f"repeated OR count >= {min_occurrences}")
        .select("game", "ply")
        .repartition(num_partitions, "game")
        .groupBy("game")
        .agg(F.expr("sort_array(collect_list(ply)) AS junctions"))
    )


def _emit_junction_boards(games: replay.ReplayedGames) -> pa.RecordBatch:
    """Emit one row per game with its moves, its `junctions` and the board at each junction."""
    played = games.played
    junctions = games.setups["junctions"]
    counts = junctions.value_lengths().to_numpy()
    indices = (
        _game_start_offsets(played.plies).repeat(counts)
        + junctions.flatten().to_numpy()
    )
    boards = _insert_final_boards(played.boards(), played.final.board, played.plies)[
        indices
    ]
    board_strings = encoding.from_byte_matrix(rules.to_letters(boards), pa.string())
    return pa.record_batch(
        {
            "white_starts": games.setups["white_starts"],
            "ucis": games.ucis(),
            "junctions": encoding.to_list_array(junctions.flatten(), counts),
            "boards": encoding.to_list_array(board_strings, counts),
        }
    )


def _position_key_sql(index: str, ply: str) -> str:
    return f"get(boards, {index}) || if(white_starts = ({ply} % 2 = 0), 'w', 'b')"


def _find_most_played_segments(pgns: DataFrame, max_length: int) -> DataFrame:
    """Return each junction's visit count, most played `line` and `next` junction, if any."""
    segments = (
        replay.map_replayed_games(
            pgns, ["junctions"], _emit_junction_boards, _JUNCTION_BOARD_SCHEMA
        )
        .selectExpr("*", "posexplode(junctions) AS (place, start)")
        .where("start < size(ucis)")
        .withColumn("stop", F.expr("get(junctions, place + 1)"))
        .selectExpr(
            f"{_position_key_sql('place', 'start')} AS position",
            f"array_join(slice(ucis, start + 1, least(stop - start, {max_length})), ' ') AS line",
            f"{_position_key_sql('place + 1', 'stop')} AS next",
        )
    )
    rank_window = Window.partitionBy("position").orderBy(F.desc("count"), "line")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        segments.groupBy("position", "line", "next")
        .count()
        .withColumns(
            {
                "visits": F.sum("count").over(total_window),
                "rank": F.rank().over(rank_window),
            }
        )
        .where("rank = 1")
    )


def _extend_walks(
    walks: DataFrame, edges: DataFrame, num_hops: int, max_length: int
) -> DataFrame:
    """Extend each walk `num_hops` times by joining the edge that starts at its `next` junction."""
    next_edges = edges.selectExpr(
        "position AS start", "struct(line, path, next) AS more"
    )
    for _ in range(num_hops):
        # Finished walks join on their own start position to avoid skew on a null join key.
        walks = walks.join(
            next_edges, F.expr("coalesce(next, position) = start"), "left"
        ).selectExpr(
            "position",
            "well_known",
            *[
                f"if(start = next, slice(concat({name}, more.{name}), 1, {max_length}), {name}) AS {name}"
                for name in ("line", "path")
            ],
            "if(start = next, more.next, NULL) AS next",
        )
    return walks


def _truncate_walks(walks: DataFrame, max_plies: int) -> DataFrame:
    """Truncate each walk at the first repeated junction in its `path`, or at `max_plies`."""
    cycle_plies_sql = (
        "transform(path, (at, ply) -> if(array_position(path, at) <= ply, ply, NULL))"
    )
    return (
        walks.withColumn("returns_at", F.expr(f"array_min({cycle_plies_sql})"))
        .withColumn("plies", F.expr(f"least(returns_at, size(line), {max_plies})"))
        .selectExpr(
            "left(position, 64) AS board",
            "endswith(position, 'w') AS white_to_move",
            "array_join(slice(line, 1, plies), ' ') AS variation",
            "plies",
            f"""CASE WHEN returns_at IS NOT NULL THEN 'cycle'
                     WHEN size(line) > {max_plies} THEN 'depth'
                     ELSE 'out_of_book' END AS stop_reason""",
        )
    )


def find_principal_variations(
    games: DataFrame, min_visits: int = 10, max_plies: int = 20
) -> DataFrame:
    """Return the principal variation from every position visited at least `min_visits` times.

    A variation ends when it leaves the book, repeats a position or reaches `max_plies`.
    """
    # Look ahead one ply to check whether a full-length line ends in a position still in the book.
    spark = games.sparkSession
    max_length = max_plies + 1
    stride = math.ceil(math.sqrt(max_length))
    with ScratchDir(spark, "junctions") as scratch, use_small_batches(spark):
        pgns = scratch.keep(
            games.selectExpr("monotonically_increasing_id() AS game", "full_pgn")
        )
        num_partitions = estimate_partitions(pgns, _TEXT_BYTES_PER_TASK)
        junctions = _find_junction_plies(pgns, min(2, min_visits), num_partitions)
        pgns = pgns.repartition(num_partitions, "game").join(
            junctions.hint("shuffle_hash"), "game"
        )
        # `path` has one entry per move in `line`: the ID of the junction it is played from, or null.
        edges = _find_most_played_segments(pgns, max_length).selectExpr(
            "position",
            f"visits >= {min_visits} AS well_known",
            "split(line, ' ') AS line",
            """concat(array(monotonically_increasing_id()),
                      array_repeat(bigint(NULL), regexp_count(line, ' '))) AS path""",
            "next",
        )
        edges = scratch.keep(edges)
        strides = ScratchDir(spark, "strides").keep(
            _extend_walks(edges, edges, stride - 1, max_length)
        )
    walks = _extend_walks(strides.where("well_known"), strides, stride - 1, max_length)
    return _truncate_walks(walks, max_plies)
