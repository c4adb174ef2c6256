"""Gold-layer jobs that build features, the report, training samples and shards from the games."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.kernels import npz
from plylake.operators import replay, report, samples, statistics
from plylake.operators.ranges import TASK_BYTES
from plylake.operators.samples import GAMES_PER_CHUNK
from plylake.runtime import use_small_batches
from plylake.scratch import ScratchDir
from plylake.sources import manifest, shards
from plylake.sources.lake import Lake
from plylake.sources.tables import empty

log = logging.getLogger(__name__)

SHARD_INDEX = "gold/shard_index"
WRITER = "gold_tensors"

_SHARD_INDEX_SCHEMA = (
    "game_id string, year bigint, month bigint, chunk bigint, setup_error string, plies int, "
    "bad_token string, file_name string, size_bytes bigint, stored_at timestamp"
)


def stored_games(lake: Lake) -> DataFrame:
    """Read all columns of the game table, raising an error if it is missing or unreadable."""
    return lake.games.read_checked("game_id")


def rebuild_features(lake: Lake) -> DataFrame:
    """Overwrite the feature table, including its schema, and return it."""
    lake.features.replace(statistics.build_game_features(stored_games(lake)))
    return lake.features.read()


def _get_high_water_mark(df: DataFrame) -> str | None:
    return df.agg(F.max("ingested_at")).first()[0]


def update_features(lake: Lake, games: DataFrame) -> int:
    """Upsert features for the games ingested since the last load and return the row count.

    The high-water mark is committed atomically with the rows, so an interrupted load is safe to
    rerun. The `load_number` column records which load wrote each row.
    """
    table = lake.features
    metadata = lake.features.marks()
    if table.exists():
        watermark = (
            metadata["ingested_through"]
            if metadata
            else _get_high_water_mark(table.read())
        )
        ingested_at = F.col("ingested_at")
        games = games.where(
            ingested_at.isNotNull() if watermark is None else ingested_at > watermark
        )
    new_watermark = _get_high_water_mark(games)
    if new_watermark is None and table.exists():
        return 0
    load_number = metadata.get("loads", 0) + 1
    features = statistics.build_game_features(games).withColumn(
        "load_number", F.lit(load_number)
    )
    return table.merge(features, ingested_through=new_watermark, loads=load_number)


def publish_report(lake: Lake) -> DataFrame:
    """Publish the dashboard statistics, computed from a single snapshot of the feature table."""
    with ScratchDir(lake.spark, "report") as scratch:
        counts = scratch.keep(report.compute_dashboard_counts(lake.features.read()))
        return lake.publish("reports/dataset", report.build_dataset_report(counts))


def publish_samples(lake: Lake, games: DataFrame) -> DataFrame:
    """Publish one row per ply with its board, full state and labels."""
    return lake.publish(
        "gold/samples", samples.with_state(replay.explode_labelled_positions(games))
    )


def publish_replay_rejects(lake: Lake, games: DataFrame) -> DataFrame:
    """Quarantine the games that cannot be fully replayed."""
    return lake.publish("gold/quarantine", replay.find_replay_rejects(games))


def rebuild_shards(
    lake: Lake,
    run_id: str,
    games_per_chunk: int = GAMES_PER_CHUNK,
    run_time: str | None = None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Write all games' samples as `<run_id>_chunk_<n>.npz`, then retire earlier runs' chunks.

    Returns the published index: one row per game with its chunk, file_name and sample count
    (`plies`). The manifest switches atomically from the old chunks to the new ones, timestamped
    `run_time`. Retired files move to a separate directory; self-play shards are unaffected. This
    is a no-op if the game table is empty. Each task writes about `task_bytes` of uncompressed
    samples.
    """
    games = stored_games(lake)
    if games.isEmpty():
        log.warning("The game table is empty; the shards stay as they are.")
        return empty(lake.spark, _SHARD_INDEX_SCHEMA)
    manifest.take_in(lake)
    file_name = F.format_string("%s_chunk_%d.npz", F.lit(run_id), "chunk")
    with ScratchDir(lake.spark, "chunks") as scratch, use_small_batches(lake.spark):
        chunked_samples = samples.build_chunked_samples(
            games, scratch, games_per_chunk, task_bytes
        )
        chunked_samples = chunked_samples.withColumn("file_name", file_name)
        index = lake.publish(
            SHARD_INDEX, shards.write_colocated(lake, chunked_samples, npz.GAME_DTYPES)
        )
    lake.report_problems("replay_failures", replay.filter_failed_replays(index))

    by_file = index.where("plies > 0").groupBy("file_name", "size_bytes", "stored_at")
    written = by_file.agg(F.sum("plies").alias("samples"))
    is_chunk = F.expr("origin = 'games'") & F.col("file_name").rlike(
        r"_chunk_[0-9]+\.npz\z"
    )
    log.info(
        "Retired %d chunk files.",
        manifest.record(lake, written, WRITER, run_time, is_chunk),
    )
    return index


def describe_chunks(lake: Lake, index: DataFrame) -> DataFrame:
    """Return each chunk file's first and last game ID, with checksums read back from the file."""
    chunks = index.groupBy("chunk", "file_name").agg(
        F.expr("min(game_id) AS first_game_id"),
        F.expr("max(game_id) AS last_game_id"),
        F.expr("max(plies) > 0 AS has_file"),
    )
    return shards.with_checksums(lake, chunks.where("has_file").drop("has_file"))
