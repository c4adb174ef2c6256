"""Storage maintenance: object store listing, table migration and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake import paths
from plylake.sources import store
from plylake.sources.games import GAMES_PER_FILE, MONTH_COLUMNS, GameTable
from plylake.sources.tables import VersionedTable, read_table


def _validate_target_path(spark: SparkSession, target: str, source: str) -> str:
    target, source = (paths.qualify(spark, path) for path in (target, source))
    if f"{target}/".startswith(f"{source.rstrip('/')}/"):
        raise ValueError(
            f"{target} must lie outside {source}, which is to stay as it is."
        )
    return target


def publish_listing(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Overwrite the table at `target` with the current listing of the store at `root`."""
    table = VersionedTable(spark, _validate_target_path(spark, target, root))
    table.replace(store.list_store(spark, root))
    return table.read()


def migrate_table(
    spark: SparkSession,
    source: str,
    source_format: str,
    target: str,
    target_format: str,
) -> DataFrame:
    """Copy a table to another format without a shuffle, then read back and return the copy.

    Any existing copy is replaced atomically once the new one is complete.
    """
    table = VersionedTable(
        spark, _validate_target_path(spark, target, source), file_format=target_format
    )
    table.replace(read_table(spark, source, source_format))
    return read_table(spark, target, target_format)


def summarize_by_month(games: DataFrame) -> DataFrame:
    """Return the file count and game statistics per archive month of a game table scan."""
    by_file = games.withColumn("file", F.input_file_name()).groupBy(
        *MONTH_COLUMNS, "file"
    )
    metrics = {
        "games": ("count(*)", F.sum),
        "plies": ("sum(ply_count)", F.sum),
        "pgn_bytes": ("sum(octet_length(full_pgn))", F.sum),
        "first_game_id": ("min(game_id)", F.min),
        "last_game_id": ("max(game_id)", F.max),
    }
    file_stats = by_file.agg(
        *(F.expr(sql).alias(name) for name, (sql, _) in metrics.items())
    )
    monthly_aggs = (agg_fn(name).alias(name) for name, (_, agg_fn) in metrics.items())
    return file_stats.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("files"), *monthly_aggs
    )


def compact_games(
    source: GameTable, target: GameTable, games_per_file: int = GAMES_PER_FILE
) -> DataFrame:
    """Compact a game table into `target`, which may be the same table.

    Returns `summarize_by_month` of the result, with file counts before and after compaction.
    """
    before = summarize_by_month(source.read()).select(
        F.struct(*MONTH_COLUMNS).alias("key"), F.col("files").alias("files_before")
    )
    target.compact(source, games_per_file)
    after = summarize_by_month(target.read()).withColumnRenamed("files", "files_after")
    joined = after.join(before, F.struct(*MONTH_COLUMNS) == F.col("key"))
    return joined.select(
        *MONTH_COLUMNS, "files_before", *after.drop(*MONTH_COLUMNS).columns
    )


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    games_per_file: int = GAMES_PER_FILE,
    file_format: str = "parquet",
) -> DataFrame:
    """Run `compact_games` from the `source` path to `target`, overwriting any existing copy.

    If `target` is `silver/games` in a new lake, the copy becomes that lake's game table.
    """
    table_paths = paths.qualify(spark, source), _validate_target_path(
        spark, target, source
    )
    tables = (GameTable(spark, path, file_format=file_format) for path in table_paths)
    return compact_games(*tables, games_per_file)
