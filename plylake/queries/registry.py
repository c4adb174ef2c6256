"""Model registry queries: versions, aliases and arena results."""

from pyspark.sql import DataFrame, SparkSession

from plylake.operators import arena, early_stopping, lineage, registry
from plylake.plans.registry import (
    evaluate_challengers,
    log_arena_results,
    plan_cleanup,
    register_pending_runs,
)
from plylake.queries.inputs import create_temp_lake
from plylake.scratch import ScratchDir
from plylake.sources.tables import load


def _load_versions_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "model_versions"), load(
        spark, data_dir, "alias_events"
    )


def current_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currently assigned alias with the event that set it."""
    return registry.get_current_aliases(load(spark, data_dir, "alias_events"))


def resolve_model_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model's champion and challenger to a run, checkpoint and weights path."""
    versions_df, events_df = _load_versions_and_events(spark, data_dir)
    return registry.resolve_roles(events_df, versions_df)


def register_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register finished runs, update the challenger aliases and return the new versions."""
    lake = create_temp_lake(spark, data_dir)
    return register_pending_runs(lake, lake.training_runs.read())


def match_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the challenger's wins, losses and draws for each arena pairing."""
    return arena.tally_matches(load(spark, data_dir, "engine_games")).drop(
        "last_finished_at"
    )


def arena_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote challengers with an arena win rate of at least 55% and return the decisions."""
    return evaluate_challengers(create_temp_lake(spark, data_dir))


def arena_result_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arena results and count the new, already logged and rejected games per pairing."""
    lake = create_temp_lake(spark, data_dir)
    return log_arena_results(lake, lake.arena_results.read())


def arena_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when a sequential test would have stopped each arena match, and its decision."""
    games_df = load(spark, data_dir, "engine_games")
    return early_stopping.decide_early_stopping(
        games_df, ScratchDir(spark, "running-tally")
    )


def registry_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a keep or delete action for each model version and checkpoint folder."""
    lake = create_temp_lake(spark, data_dir)
    return plan_cleanup(lake, lake.store_objects.read())


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's parent, generation and root version."""
    return lineage.model_lineage(*_load_versions_and_events(spark, data_dir))


def model_elo_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's Elo rating from cumulative arena gains along its lineage."""
    versions_df, events_df = _load_versions_and_events(spark, data_dir)
    return lineage.elo_progression(
        versions_df, events_df, load(spark, data_dir, "engine_games")
    )
