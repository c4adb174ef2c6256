"""End-to-end pipeline from the leaderboard to features and training shards."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.operators.leaderboards import ArchiveSelection
from plylake.plans import bronze, gold, silver
from plylake.plans.stages import stage
from plylake.sources.lake import Lake
from plylake.sources.site import Site


def format_run_id(run_time: str) -> str:
    """Format an ISO timestamp as the run ID that prefixes the run's chunk files."""
    return f"{datetime.fromisoformat(run_time):%Y%m%d_%H%M%S}"


def refresh(
    lake: Lake, site: Site, selection: ArchiveSelection, run_time: str
) -> DataFrame:
    """Fetch, ingest, and rebuild features and shards; the first failure raises a StageError.

    Returns, per archive month, what each table holds afterwards.
    """
    with stage("fetch archives"):
        bronze.fetch_top_players(lake, site, selection)
    with stage("ingest games"):
        games_before = lake.games.read()
        silver.ingest_inbox(lake, run_time)
    with stage("rebuild features"):
        features = gold.rebuild_features(lake)
    with stage("rebuild shards"):
        index = gold.rebuild_shards(lake, format_run_id(run_time), run_time=run_time)

    month_columns = ["year", "month"]
    combined = lake.games.read().selectExpr(*month_columns, "true AS is_stored")
    for df in (
        games_before.selectExpr(*month_columns, "true AS was_stored"),
        features.select(*month_columns, "game_length_cat"),
        index.select(*month_columns, "plies"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy(*month_columns).agg(
        F.expr("count(is_stored) AS games"),
        F.expr("count(is_stored) - count(was_stored) AS new_games"),
        F.expr("count(game_length_cat) AS feature_rows"),
        F.expr("count_if(game_length_cat = 'long') AS long_games"),
        F.expr("coalesce(sum(plies), 0) AS samples"),
    )
