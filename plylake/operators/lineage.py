"""Model lineage: the champion each version was trained from, and the cumulative Elo gain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plylake.operators import arena
from plylake.operators.registry import VERSION_KEY
from plylake.scratch import ScratchDir

BASE_ELO = 1500


def parents(versions: DataFrame, alias_events: DataFrame) -> DataFrame:
    """Return each version's parent: the champion at creation time, if that is an older version.

    The as-of join is a running maximum over the time-ordered union of both tables, which avoids
    joining versions to events. On equal timestamps the version sorts first and ignores the event.
    """
    champion_events = alias_events.where("alias = 'champion'").selectExpr(
        "model", "set_at AS time", "true AS is_event", "struct(seq, version) AS event"
    )
    created_versions = versions.selectExpr(
        "model", "created_at AS time", "false AS is_event", "version"
    )
    as_of_window = Window.partitionBy("model").orderBy("time", "is_event")
    return (
        created_versions.unionByName(champion_events, allowMissingColumns=True)
        .withColumn("champion", F.max("event").over(as_of_window)["version"])
        .where("NOT is_event")
        .selectExpr(
            *VERSION_KEY, "if(champion < version, champion, NULL) AS parent_version"
        )
    )


def _extend_walks(walks: DataFrame, base_walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the walk in `base_walks` that starts at its endpoint."""
    next_walks = base_walks.selectExpr(
        "model",
        "version AS root_version",
        "struct(root_version, generation, total, open) AS next",
    )
    updates = {
        "root_version": F.expr("coalesce(next.root_version, root_version)"),
        "generation": F.expr("generation + coalesce(next.generation, 0)"),
        "total": F.expr("total + coalesce(next.total, 0)"),
        "open": F.expr("coalesce(next.open, false)"),
    }
    return (
        walks.join(next_walks, ["model", "root_version"], "left")
        .withColumns(updates)
        .drop("next")
    )


def trace_to_roots(edges: DataFrame, weight: str = "0D", hops: int = 5) -> DataFrame:
    """Add root_version, generation and `total` (`weight` summed to the root) to `parents` rows.

    Uses pointer jumping: each iteration multiplies the length of every unfinished walk by `hops`,
    so the number of iterations is logarithmic in the maximum lineage depth.
    """
    scratch = ScratchDir(edges.sparkSession, "lineage")
    walks = edges.selectExpr(
        "*",
        "coalesce(parent_version, version) AS root_version",
        "if(parent_version IS NULL, 0, 1) AS generation",
        f"if(parent_version IS NULL, 0, {weight}) AS total",
        "parent_version IS NOT NULL AS open",
    )
    while True:
        base_walks, metrics = scratch.keep_measured(walks, still_open="count_if(open)")
        if not metrics["still_open"]:
            return base_walks
        walks = base_walks
        for _ in range(hops - 1):
            walks = _extend_walks(walks, base_walks)


def model_lineage(versions: DataFrame, alias_events: DataFrame) -> DataFrame:
    """Return each version's parent, generation (number of ancestors) and root version."""
    return trace_to_roots(parents(versions, alias_events)).select(
        *VERSION_KEY, "parent_version", "generation", "root_version"
    )


def elo_progression(
    versions: DataFrame, alias_events: DataFrame, engine_games: DataFrame
) -> DataFrame:
    """Compute each version's Elo as its parent's plus the gain implied by their arena results.

    Scores are smoothed by adding half a point to each side, so a perfect score gives a finite gain.
    """
    elo_gains = arena.tally_matches(engine_games).selectExpr(
        "model",
        "challenger AS version",
        "champion AS parent_version",
        "games",
        "400 * log10((wins + draws / 2 + 0.5D) / (losses + draws / 2 + 0.5D)) AS elo_gain",
    )
    edges = parents(versions, alias_events).join(
        elo_gains, [*VERSION_KEY, "parent_version"], "left"
    )
    return trace_to_roots(
        edges.fillna(0, ["games", "elo_gain"]), weight="elo_gain"
    ).selectExpr(*VERSION_KEY, "games", "elo_gain", f"{BASE_ELO} + total AS elo")
