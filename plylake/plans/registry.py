"""Model registry jobs: registration, promotion and cleanup planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.functions import pointers
from plylake.operators import arena, registry
from plylake.scratch import ScratchDir
from plylake.sources.lake import Lake

REGISTRATIONS = "reports/registrations"


def assign_aliases(lake: Lake, assignments: DataFrame) -> int:
    """Apply (model, alias, version) assignments and return the number of aliases changed.

    The event log is written first and the alias table is then synced from it, so the next call
    recovers from a failure between the two writes. Aliases that are already correct are skipped.
    """
    num_changed = lake.alias_events.append(
        registry.build_assignment_events(assignments, lake.alias_events.read())
    )
    changes = registry.get_latest_assignments(lake.alias_events.read())
    if lake.aliases.exists():
        changes = changes.join(lake.aliases.read(), "seq", "left_anti").select(
            *changes.columns
        )
    lake.aliases.merge(changes)
    return num_changed


def _apply_registrations(lake: Lake) -> DataFrame:
    table = lake.table(REGISTRATIONS)
    versions = table.read()
    lake.model_versions.append_new(versions, registry.VERSION_KEY)
    challengers = versions.groupBy("model").agg(F.expr("max(version) AS version"))
    assign_aliases(lake, challengers.withColumn("alias", F.lit("challenger")))
    table.mark(pending=False)
    return versions


def register_pending_runs(lake: Lake, runs: DataFrame) -> DataFrame:
    """Register the eligible `runs` and make each model's latest new version its challenger.

    Returns the new versions as stored in the registry. They are staged as pending first, so the
    next call completes an interrupted registration with the same version numbers.
    """
    table = lake.table(REGISTRATIONS)
    if table.marks().get("pending"):
        _apply_registrations(lake)
    with ScratchDir(lake.spark, "registrations") as scratch:
        registry_state = lake.model_versions.read(), lake.alias_events.read()
        table.replace(
            registry.build_pending_versions(runs, *registry_state, scratch),
            pending=True,
        )
    new_versions = _apply_registrations(lake)

    challengers = lake.aliases.read().where("alias = 'challenger'")
    return (
        lake.model_versions.read()
        .join(new_versions, registry.VERSION_KEY, "left_semi")
        .join(challengers, registry.VERSION_KEY, "left")
        .select(
            *registry.VERSION_KEY,
            "run_id",
            pointers.checkpoint_uri(F.col("pointer_json")).alias("checkpoint_uri"),
            F.expr("alias IS NOT NULL AS is_challenger"),
        )
    )


def log_arena_results(lake: Lake, results: DataFrame) -> DataFrame:
    """Append new arena results to the finished-game log; return counts per pairing and `fate`.

    Downstream counts only collapse duplicate rows of a game ID, so a conflicting result would
    count as a second game. Conflicting and incomplete results go to the `refused_arena_results`
    report instead. The append is idempotent.
    """
    with ScratchDir(lake.spark, "arena-results") as scratch:
        reconciled = scratch.keep(
            arena.reconcile_results(results, lake.engine_games.read())
        )
        rejected = reconciled.where("fate IN ('incomplete', 'conflict')")
        lake.report_problems("refused_arena_results", rejected)
        lake.engine_games.append(reconciled.where("fate = 'new'").drop("fate"))
        counts = reconciled.groupBy(*arena.PAIRING_KEY, "fate").agg(
            F.expr("count(*) AS games")
        )
        return lake.publish("reports/arena_results", counts)


def evaluate_challengers(
    lake: Lake, threshold: float = arena.PROMOTION_WIN_RATE, model: str | None = None
) -> DataFrame:
    """Promote challengers that pass the arena win-rate threshold, optionally for one `model` only.

    Returns the published decisions, which reflect the aliases before promotion.
    """
    decisions = arena.decide_promotions(
        lake.engine_games.read(), lake.alias_events.read(), threshold
    )
    if model is not None:
        decisions = decisions.where(F.col("model") == model)
    decisions = lake.publish("reports/arena", decisions)
    unpaired = decisions.where("champion IS NULL OR challenger IS NULL")
    lake.report_problems(
        "models_without_pairing", unpaired.select("model", *registry.ROLES)
    )
    promoted = decisions.where("promoted").selectExpr("model", "challenger AS version")
    assign_aliases(lake, promoted.withColumn("alias", F.lit("champion")))
    return decisions


def plan_cleanup(lake: Lake, objects: DataFrame) -> DataFrame:
    """Publish which versions, and which of this lake's trainer folders in `objects`, are deletable.

    This is a dry run; nothing is deleted.
    """
    models_dir = lake.models_prefix.rstrip("/")
    versions = lake.model_versions.read()
    events = lake.alias_events.read()
    retention = registry.version_retention(versions, events, models_dir)
    retention = lake.publish("reports/version_retention", retention)
    unreadable = retention.where("kept AND checkpoint_uri IS NULL")
    lake.report_problems(
        "unreadable_pointers", unreadable.select(*registry.VERSION_KEY, "pointer_json")
    )
    return lake.publish(
        "reports/cleanup", registry.build_cleanup_plan(retention, objects, models_dir)
    )
