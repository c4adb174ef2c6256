"""Run one generation of the training loop: export self-play, train a challenger, evaluate it."""

import json
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake import paths
from plylake.models.network import MAIN_MODEL
from plylake.models.trainer import LEARNING_RATE
from plylake.operators.feed import FeedSettings
from plylake.operators.registry import ROLES
from plylake.plans import registry, selfplay, training
from plylake.plans.stages import stage
from plylake.sources import manifest, shards
from plylake.sources.lake import Lake
from plylake.sources.tables import from_records

_SUMMARY_SCHEMA = (
    "step int, stage string, status string, files bigint, samples bigint, loss double, "
    "champion bigint, challenger bigint, games bigint, win_rate double, promoted boolean"
)


def get_available_shards(lake: Lake) -> DataFrame:
    """Return the manifest's current shards plus shards in the store listing it has never tracked.

    Exported self-play shards use their last game's finish time as `modified_at`. Otherwise an
    initial export would make the oldest games look as recent as the newest.
    """
    current_shards = manifest.current(lake)
    if (index := lake.table(selfplay.SELFPLAY_INDEX)).exists():
        current_shards = current_shards.join(
            index.read().select("file_name", "finished_at"), "file_name", "left"
        )
        current_shards = current_shards.withColumn(
            "modified_at", F.coalesce("finished_at", "modified_at")
        )
    current_shards = current_shards.select(
        "path", "size_bytes", "modified_at", "location", "pieces"
    )
    listed_shards = shards.filter_shards(lake.store_objects.read())
    untracked_shards = listed_shards.join(
        manifest.entries(lake).select("path"), "path", "left_anti"
    )
    return current_shards.unionByName(untracked_shards, allowMissingColumns=True)


def run_generation(
    lake: Lake,
    name: str,
    settings: FeedSettings,
    learning_rate: float = LEARNING_RATE,
    model: str = MAIN_MODEL,
    arena_results: DataFrame | None = None,
) -> DataFrame:
    """Run the incomplete stages of generation `name` and return one summary row per stage.

    The first failure raises a StageError, and the next call resumes from that stage. The evaluation
    stage first logs `arena_results`, if given. It stays "waiting" and is retried on each call until
    the new challenger has arena games in the log.
    """

    def export() -> dict[str, Any]:
        index = selfplay.export_selfplay(lake)
        totals = index.selectExpr(
            "count(*) AS files", "coalesce(sum(samples), 0) AS samples"
        )
        return totals.first().asDict()

    def train() -> dict[str, Any]:
        epochs = training.train_challenger(
            lake,
            get_available_shards(lake),
            f"{model}_{name}",
            settings,
            learning_rate,
            model,
        )
        return epochs.where("is_best").select("samples", "loss").first().asDict()

    def evaluate() -> dict[str, Any]:
        if arena_results is not None:
            registry.log_arena_results(lake, arena_results)
        evaluations = registry.evaluate_challengers(lake, model=model)
        evaluation = evaluations.select(*ROLES, "games", "win_rate", "promoted").first()
        return evaluation.asDict() | {
            "status": "done" if evaluation.games else "waiting"
        }

    progress_path = f"{lake.root}/generations/{model}/{name}.json"
    progress = (
        json.loads(paths.read_bytes(progress_path))
        if paths.exists(progress_path)
        else {}
    )
    stages = {
        "export self-play": export,
        "train challenger": train,
        "judge challenger": evaluate,
    }
    for step, (stage_name, run_stage) in enumerate(stages.items(), start=1):
        if progress.get(stage_name, {}).get("status") != "done":
            with stage(stage_name):
                progress[stage_name] = {
                    "step": step,
                    "stage": stage_name,
                    "status": "done",
                } | run_stage()
            paths.write_bytes(
                progress_path, json.dumps(progress).encode(), lake.staging
            )
    return from_records(lake.spark, list(progress.values()), _SUMMARY_SCHEMA)
