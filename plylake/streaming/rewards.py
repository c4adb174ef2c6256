"""Labels self-play positions as soon as their game's result is reported.

The delay between a position and its game's result is unbounded, so a stream-stream join would have
to keep every position in state indefinitely. Instead, only pending positions are stored, in a
table, and the samples table records what has already been labelled. Each micro-batch reads and
updates only the pending positions of its own games.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plylake import schemas
from plylake.operators import selfplay
from plylake.operators.selfplay import PLY_KEY
from plylake.relational import filter_new_rows
from plylake.scratch import ScratchDir
from plylake.sources.lake import Lake
from plylake.sources.tables import AppendTable, VersionedTable
from plylake.streaming.micro_batches import read_append_stream, start

_FOLDER = "live/selfplay"


def labelled_samples_table(lake: Lake) -> AppendTable:
    """Return the table of labelled samples that `follow_selfplay` appends to."""
    return AppendTable(
        lake.spark, f"{lake.root}/{_FOLDER}/samples", schemas.SELFPLAY_SAMPLES
    )


def pending_positions_table(lake: Lake) -> VersionedTable:
    """Return the table of positions whose game has no reported result yet."""
    return lake.table(
        f"{_FOLDER}/waiting", keys=tuple(PLY_KEY), removed_when="labelled"
    )


def _ended_games_table(lake: Lake) -> AppendTable:
    return AppendTable(
        lake.spark, f"{lake.root}/{_FOLDER}/ends", "game_id bigint, score int"
    )


def _build_id_range_filter(events: DataFrame, max_game_id: int) -> Column:
    """Build a predicate that covers the events' games and lets Parquet skip most of the history.

    IDs are bucketed by the log2 of their distance from `max_game_id`. This yields at most 65
    ranges and gives each isolated late-arriving game a narrow one.
    """
    bucket = F.floor(F.log2(F.lit(float(max_game_id)) - F.col("game_id") + 1))
    ranges = events.groupBy(bucket).agg(F.min("game_id"), F.max("game_id")).collect()
    predicates = (F.col("game_id").between(low, high) for _, low, high in ranges)
    return functools.reduce(operator.or_, predicates, F.lit(False))


def _label_batch(lake: Lake, batch: DataFrame, scratch: ScratchDir) -> None:
    """Label one micro-batch. Pending positions are deleted last, so a retry is safe at any point."""
    samples_table = labelled_samples_table(lake)
    pending_table = pending_positions_table(lake)
    ended_table = _ended_games_table(lake)
    events, metrics = scratch.keep_measured(
        batch.distinct(), newest="coalesce(max(game_id), 0)"
    )
    id_filter = _build_id_range_filter(events, metrics["newest"])

    new_results = events.where("score IS NOT NULL").select("game_id", "score")
    ended_table.append(new_results)
    results = ended_table.read().where(id_filter).distinct()
    moves = events.where("score IS NULL").drop("score")
    pending = (
        pending_table.read().where(id_filter)
        if pending_table.exists()
        else moves.limit(0)
    )
    resolved = pending.select(*moves.columns).join(new_results, "game_id", "left_semi")
    labelled = selfplay.with_rewards(
        moves.unionByName(resolved).distinct().join(results, "game_id")
    )
    existing = samples_table.read().where(id_filter)
    samples_table.append(
        filter_new_rows(labelled.select(*existing.columns), existing, PLY_KEY)
    )
    new_pending = moves.join(results, "game_id", "left_anti").withColumn(
        "labelled", F.lit(False)
    )
    pending_table.merge(
        new_pending.unionByName(resolved.withColumn("labelled", F.lit(True)))
    )


def follow_selfplay(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Append each position with a known move to the samples exactly once, after its game ends."""

    def process_batch(batch: DataFrame, _: int) -> None:
        with ScratchDir(lake.spark, "rewards") as scratch:
            _label_batch(lake, batch, scratch)

    moves = selfplay.logged_moves(read_append_stream(lake.selfplay_positions))
    results = selfplay.game_ends(read_append_stream(lake.engine_games)).select(
        "game_id", "score"
    )
    events = moves.unionByName(results, allowMissingColumns=True)
    return start(events, f"{lake.root}/{_FOLDER}/_checkpoint", process_batch, every)
