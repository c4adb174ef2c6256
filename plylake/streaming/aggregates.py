"""Streaming aggregations over the game table, the engine's game log and the alias log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plylake.operators import arena, book, registry, statistics
from plylake.runtime import use_small_batches
from plylake.sources.lake import Lake
from plylake.sources.tables import VersionedTable
from plylake.streaming.micro_batches import (
    read_append_stream,
    read_game_stream,
    start_upsert_stream,
    start,
)


def opening_stats(lake: Lake) -> VersionedTable:
    """Return the output table of `follow_opening_stats`."""
    return lake.table("live/opening_stats", keys=("eco",))


def follow_opening_stats(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start a stream that updates each opening's outcomes and mean rating as games are appended."""
    table = opening_stats(lake)
    return start_upsert_stream(
        table, statistics.opening_stats(read_game_stream(table, lake.games)), every
    )


def position_book(lake: Lake) -> VersionedTable:
    """Return the output table of `follow_position_book`."""
    return lake.table("live/position_book", keys=(*book.POSITION, "uci"), additive=True)


def follow_position_book(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start a stream that replays appended games and adds their visit counts to the position book.

    The book has nearly one row per ply, too many for a state store. Instead, each micro-batch's
    counts are merged into the table, which records the last committed batch ID for idempotency.
    """
    table = position_book(lake)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.marks().get("batch", -1):
            # Micro-batches run in a separate SparkSession.
            with use_small_batches(batch_df.sparkSession):
                table.merge(book.move_visits(batch_df), batch=batch_id)

    games = read_game_stream(table, lake.games).select("result", "full_pgn")
    return start(games, f"{table.path}/_checkpoint", merge_batch, every)


def scoreboard(lake: Lake) -> VersionedTable:
    """Return the output table of `follow_scoreboard`."""
    return lake.table("live/scoreboard", keys=tuple(arena.PAIRING_KEY))


def follow_scoreboard(
    lake: Lake, every: str | None = None, threshold: float = arena.PROMOTION_WIN_RATE
) -> StreamingQuery:
    """Start a stream that updates each arena pairing's results and promotion gate status."""
    match_totals = arena.tally_matches(read_append_stream(lake.engine_games))
    with_gate_status = match_totals.withColumn(
        "passes", arena.passes_gate(F.col("win_rate"), threshold)
    )
    return start_upsert_stream(scoreboard(lake), with_gate_status, every)


def game_rates(lake: Lake) -> VersionedTable:
    """Return the output table of `follow_game_rates`."""
    return lake.table("live/game_rates", keys=("kind", "hour_start"))


def follow_game_rates(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start a stream that counts finished games per hour. Late rows update their event-time hour."""
    hourly_counts = arena.hourly_game_counts(read_append_stream(lake.engine_games))
    return start_upsert_stream(game_rates(lake), hourly_counts, every)


def follow_aliases(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start a stream that updates aliases. Deletes stay in state so stale events cannot undo them."""
    latest = registry.get_latest_assignments(read_append_stream(lake.alias_events))
    return start_upsert_stream(lake.aliases, latest, every)
