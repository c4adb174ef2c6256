"""Determine which game archives to fetch from leaderboard API responses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from plylake.functions import fields, payloads
from plylake.operators.parsing import with_archive_fields
from plylake.schemas import REQUEST_KEY


@dataclass(frozen=True)
class ArchiveSelection:
    """Which players' archives to fetch. `year` and `month` default to the snapshot's fetch date."""

    category: str = "live_rapid"
    limit: int = 20
    fallback: Sequence[str] = ("zorvath_bot", "quelmira_x")
    year: int | None = None
    month: int | None = None


def top_players(snapshots: DataFrame, selection: ArchiveSelection) -> DataFrame:
    """Return each snapshot's top players in a category, or the fallback list if it is invalid.

    A valid snapshot that does not contain the category produces no rows.
    """
    category = selection.category
    leaderboard = F.col("members")
    parsed_df = snapshots.withColumn(
        "members",
        F.when(
            F.expr("status = 200"),
            payloads.parse_json_object(
                F.col("payload"), {category: ArrayType(VariantType())}
            ),
        ),
    )
    entries = leaderboard[category]
    usernames = F.transform(
        F.slice(entries, 1, selection.limit),
        lambda entry: payloads.get_variant_string_field(entry, "username"),
    )
    categories = F.json_object_keys("payload")
    is_category_missing = leaderboard.isNotNull() & ~F.array_contains(
        categories, category
    )
    usernames_df = parsed_df.withColumn(
        "names", F.coalesce(usernames, F.when(is_category_missing, F.array()))
    )
    flagged_df = usernames_df.withColumn(
        "fallback", F.expr("names IS NULL OR exists(names, name -> name IS NULL)")
    )
    selected_names = F.when(
        F.col("fallback"), F.lit(list(selection.fallback))
    ).otherwise(F.col("names"))
    return flagged_df.select(
        "*", F.posexplode(selected_names).alias("place", "username")
    ).selectExpr(
        "snapshot_id", "fetched_at", "place + 1 AS position", "username", "fallback"
    )


def _with_month(players: DataFrame, selection: ArchiveSelection) -> DataFrame:
    fetched_at_utc = fields.to_utc_wall_time(F.col("fetched_at"))
    return players.withColumns(
        {
            "year": F.coalesce(F.lit(selection.year), F.year(fetched_at_utc)).cast(
                "bigint"
            ),
            "month": F.coalesce(F.lit(selection.month), F.month(fetched_at_utc)).cast(
                "bigint"
            ),
        }
    )


def build_archive_requests(
    snapshots: DataFrame, selection: ArchiveSelection
) -> DataFrame:
    """Return the distinct (username, year, month) archives to request for the snapshots."""
    return (
        _with_month(top_players(snapshots, selection), selection)
        .select(*REQUEST_KEY)
        .distinct()
    )


def build_backfill_plan(
    snapshots: DataFrame,
    games: DataFrame,
    pending_files: DataFrame,
    selection: ArchiveSelection,
) -> DataFrame:
    """Count stored games and pending files per ranked player and month; flag those with neither.

    The three inputs are unioned and grouped once, so each is partially aggregated before a single
    shuffle.
    """
    ranked_df = _with_month(top_players(snapshots, selection), selection).selectExpr(
        "lower(username) AS player",
        "year",
        "month",
        "if(fallback, NULL, position) AS position",
    )
    stored_df = games.selectExpr(
        "explode(array_distinct(array(lower(username), lower(white), lower(black)))) AS player",
        "year",
        "month",
        "true AS is_game",
    )
    pending_df = with_archive_fields(pending_files).selectExpr(
        "lower(username) AS player", "year", "month", "true AS is_file"
    )
    return (
        ranked_df.unionByName(stored_df, allowMissingColumns=True)
        .unionByName(pending_df, allowMissingColumns=True)
        .groupBy("player", "year", "month")
        .agg(
            F.expr("min(position) AS best_position"),
            F.expr("count(is_game) AS stored_games"),
            F.expr("count(is_file) AS waiting_files"),
        )
        .where("best_position IS NOT NULL")
        .withColumn("needs_fetch", F.expr("stored_games = 0 AND waiting_files = 0"))
    )
