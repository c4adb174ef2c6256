"""Queries covering ingestion from leaderboards and raw PGN files into the game table."""

from pyspark.sql import DataFrame, SparkSession

from plylake.operators import leaderboards, parsing, statistics
from plylake.operators.leaderboards import ArchiveSelection
from plylake.plans import backfill, bronze, refresh, silver
from plylake.queries import inputs
from plylake.queries.inputs import RUN_TIME, load_raw_files, create_temp_lake
from plylake.scratch import ScratchDir
from plylake.sources import inbox
from plylake.sources.site import RecordedSite, ReplayedSite
from plylake.sources.tables import load, repartition_if_small
from plylake.web import RetryPolicy


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "leaderboards"))


def _load_recorded_site(spark: SparkSession, data_dir: str) -> RecordedSite:
    return RecordedSite(
        _load_snapshots(spark, data_dir), load(spark, data_dir, "archive_responses")
    )


def _load_raw_games(
    spark: SparkSession, data_dir: str, keep_empty_files: bool = False
) -> DataFrame:
    return repartition_if_small(
        parsing.split_games(load(spark, data_dir, "bronze_files"), keep_empty_files)
    )


def leaderboard_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rapid players of each leaderboard snapshot, or the fallback list."""
    return leaderboards.top_players(
        _load_snapshots(spark, data_dir), ArchiveSelection()
    ).drop("fetched_at")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the top players' recorded archives in an inbox and return each request's outcome."""
    site = _load_recorded_site(spark, data_dir)
    report = bronze.fetch_top_players(create_temp_lake(spark), site, ArchiveSelection())
    return report.drop("attempts", "status", "write_error")


def archive_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ranked player's archive months, flagging those neither ingested nor pending."""
    lake = create_temp_lake(spark, data_dir)
    pending_files = load(spark, data_dir, "bronze_files")
    return bronze.plan_backfill(
        lake, _load_snapshots(spark, data_dir), pending_files, ArchiveSelection()
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing months with up to three fetch attempts and return each month's outcome."""
    responses = load(spark, data_dir, "archive_responses")
    site = ReplayedSite(
        _load_snapshots(spark, data_dir),
        responses,
        RetryPolicy(attempts=3, first_wait=0),
    )
    pending_files = load(spark, data_dir, "bronze_files")
    return backfill.backfill(
        create_temp_lake(spark, data_dir),
        site,
        pending_files,
        ArchiveSelection(),
        RUN_TIME,
    )


def pgn_split_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files from an inbox directory and return one row per game."""
    lake = create_temp_lake(spark)
    inbox.write_raw_files(lake, load_raw_files(spark, data_dir))
    snapshot = inbox.snapshot_listing(
        inbox.waiting_files(lake), ScratchDir(spark, "inbox")
    )
    return parsing.extract_game_sections(parsing.split_games(inbox.read_text(snapshot)))


def pgn_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all PGN tags from each raw game."""
    return parsing.extract_game_tags(_load_raw_games(spark, data_dir))


def pgn_main_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw game's moves without comments, variations or annotations."""
    return parsing.main_lines(_load_raw_games(spark, data_dir))


def pgn_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw game to PGN containing only its tags, numbered main line and result."""
    return parsing.normalize_pgn_texts(_load_raw_games(spark, data_dir))


def parsed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid raw games into typed columns, without deduplicating."""
    return parsing.parse_games(_load_raw_games(spark, data_dir)).drop("full_pgn")


def quarantine_bad_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw games and return them with their rejection reasons."""
    quarantine = create_temp_lake(spark).quarantine
    quarantine.append(
        parsing.get_rejected_games(
            parsing.validate_games(_load_raw_games(spark, data_dir))
        )
    )
    return quarantine.read().drop("raw_text")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate, already ingested and new games in each raw file."""
    raw_games = _load_raw_games(spark, data_dir, keep_empty_files=True)
    return parsing.audit_ingestion(raw_games, inputs.games(spark, data_dir))


def new_games_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that ingestion would append, without writing an inbox or game table."""
    parsed = parsing.parse_games(_load_raw_games(spark, data_dir)).drop("full_pgn")
    return parsing.new_games(parsed, inputs.games(spark, data_dir)).drop("game_index")


def opening_win_rate_from_pgn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute White's win rate per opening directly from the raw files."""
    games = parsing.first_copies(parsing.parse_games(_load_raw_games(spark, data_dir)))
    return statistics.opening_win_rates(games)


def silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files from an inbox into the game table and return the appended rows."""
    lake = create_temp_lake(spark, data_dir)
    inbox.write_raw_files(lake, load_raw_files(spark, data_dir))
    silver.ingest_inbox(lake, RUN_TIME)
    return lake.games.read_appended()


def silver_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion before archiving, add more files, resume, and return the game table."""
    lake = create_temp_lake(spark, data_dir)
    files = load_raw_files(spark, data_dir)
    before_cutoff = "modified_at < TIMESTAMP '2025-01-10 00:00:00Z'"
    inbox.write_raw_files(lake, files.where(before_cutoff))
    silver.ingest_inbox(lake, "2025-01-10T02:00:00", archive=False)
    inbox.write_raw_files(lake, files.where(f"NOT {before_cutoff}"))
    silver.ingest_inbox(lake, RUN_TIME)
    return lake.games.read().select(
        "game_id", "source_file", "ply_count", "ingested_at"
    )


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, ingest, and rebuild features and shards; what each archive month then holds."""
    lake = create_temp_lake(spark, data_dir)
    inbox.write_raw_files(lake, load_raw_files(spark, data_dir))
    return refresh.refresh(
        lake, _load_recorded_site(spark, data_dir), ArchiveSelection(), RUN_TIME
    )
