"""Model registry operators: alias resolution, version registration and cleanup planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plylake.functions import pointers
from plylake.layout import BUCKET, MODELS, TRAINER_FOLDER_PREFIX
from plylake.operators.numbering import with_row_number
from plylake.operators.tracking import with_best_checkpoint
from plylake.scratch import ScratchDir

ROLES = ("champion", "challenger")
ALIAS_KEY = ["model", "alias"]
VERSION_KEY = ["model", "version"]
MODELS_FOLDER = f"{BUCKET}/{MODELS}"


def get_latest_assignments(alias_events: DataFrame) -> DataFrame:
    """Return the latest event per alias. A null version marks a removal. Supports streaming."""
    return alias_events.groupBy(*ALIAS_KEY).agg(
        F.expr("max_by(version, seq) AS version"),
        F.expr("max(seq) AS seq"),
        F.expr("max_by(set_at, seq) AS set_at"),
    )


def get_current_aliases(alias_events: DataFrame) -> DataFrame:
    """Return the aliases that are currently assigned to a version."""
    return get_latest_assignments(alias_events).where("version IS NOT NULL")


def build_assignment_events(
    assignments: DataFrame, alias_events: DataFrame
) -> DataFrame:
    """Build events for the (model, alias, version) `assignments` that are not already current.

    Sequence numbers continue from the log's last event. There is at most one event per model and
    alias.
    """
    changes = assignments.join(
        get_latest_assignments(alias_events), [*ALIAS_KEY, "version"], "left_anti"
    )
    last_seq = alias_events.selectExpr("coalesce(max(seq), 0)").scalar()
    numbered_changes = changes.withColumn(
        "step", F.row_number().over(Window.orderBy(*ALIAS_KEY))
    )
    return numbered_changes.select(
        (last_seq + F.col("step")).alias("seq"),
        *ALIAS_KEY,
        "version",
        F.expr("current_timestamp() AS set_at"),
    )


def _with_checkpoint(versions: DataFrame, models_folder: str) -> DataFrame:
    uri = F.col("checkpoint_uri")
    return versions.withColumn(
        "checkpoint_uri", pointers.checkpoint_uri(F.col("pointer_json"))
    ).withColumns(
        {
            "weights_path": pointers.weights_path(uri),
            "trainer_dir": pointers.trainer_dir(uri, F.col("model"), models_folder),
        }
    )


def resolve_aliases(
    aliases: DataFrame, versions: DataFrame, models_folder: str = MODELS_FOLDER
) -> DataFrame:
    """Resolve rows of (model, alias, version) to their run, checkpoint and weights."""
    return _with_checkpoint(
        aliases.join(versions, VERSION_KEY, "left"), models_folder
    ).select(
        *ALIAS_KEY, "version", "run_id", "checkpoint_uri", "weights_path", "trainer_dir"
    )


def resolve_roles(
    alias_events: DataFrame, versions: DataFrame, models_folder: str = MODELS_FOLDER
) -> DataFrame:
    """Resolve every known model's champion and challenger, leaving unresolved columns null."""
    models = alias_events.select("model").union(versions.select("model"))
    placeholders = models.withColumn("alias", F.explode(F.lit(list(ROLES))))
    role_events = alias_events.where(F.col("alias").isin(*ROLES))
    roles = get_latest_assignments(
        role_events.unionByName(placeholders, allowMissingColumns=True)
    )
    return resolve_aliases(roles, versions, models_folder)


def build_pending_versions(
    runs: DataFrame, versions: DataFrame, alias_events: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Build registry rows for finished runs that have a checkpoint but are not registered yet.

    Version numbers are assigned in order of run end time. They continue from the highest one in
    the versions or the alias history, so the number of a deleted version is not reused.
    """
    finished_runs = runs.where("status = 'FINISHED' AND model IS NOT NULL")
    unregistered_runs = (
        with_best_checkpoint(finished_runs)
        .select("model", "run_id", "end_time", "checkpoint_uri")
        .where("checkpoint_uri IS NOT NULL")
        .join(versions, "run_id", "left_anti")
    )
    used_versions = versions.select(*VERSION_KEY).union(
        alias_events.select(*VERSION_KEY)
    )
    max_versions = used_versions.groupBy("model").agg(F.expr("max(version) AS highest"))
    numbered_runs = with_row_number(
        unregistered_runs, [F.asc_nulls_last("end_time"), "run_id"], scratch, ["model"]
    )
    return numbered_runs.join(max_versions, "model", "left").select(
        "model",
        F.expr("coalesce(highest, 0) + row_number + 1 AS version"),
        "run_id",
        F.expr("current_timestamp() AS created_at"),
        pointers.pointer_json(F.col("checkpoint_uri")).alias("pointer_json"),
    )


def version_retention(
    versions: DataFrame, alias_events: DataFrame, models_folder: str = MODELS_FOLDER
) -> DataFrame:
    """Add each version's checkpoint and a `kept` flag, true for a champion or challenger."""
    roles = get_current_aliases(alias_events.where(F.col("alias").isin(*ROLES)))
    retained_versions = roles.groupBy(*VERSION_KEY).agg(F.expr("true AS kept"))
    flagged_versions = versions.join(retained_versions, VERSION_KEY, "left").fillna(
        False, "kept"
    )
    return _with_checkpoint(flagged_versions, models_folder)


def summarize_trainer_folders(
    objects: DataFrame, models_folder: str = MODELS_FOLDER
) -> DataFrame:
    """Count objects and bytes per trainer folder (model, name). Model names may contain slashes."""
    prefix = f"{models_folder}/"
    model_objects = objects.where(F.col("path").startswith(prefix)).selectExpr(
        "size_bytes", f"split(substr(path, {len(prefix) + 1}), '/') AS segments"
    )
    folders = model_objects.selectExpr(
        "*", "posexplode(slice(segments, 1, size(segments) - 1)) AS (level, name)"
    ).where(f"level > 0 AND startswith(name, '{TRAINER_FOLDER_PREFIX}')")
    model = F.expr("array_join(slice(segments, 1, level), '/') AS model")
    return folders.groupBy(model, "name").agg(
        F.expr("count(*) AS objects"), F.expr("sum(size_bytes) AS size_bytes")
    )


def build_cleanup_plan(
    retention: DataFrame, objects: DataFrame, models_folder: str = MODELS_FOLDER
) -> DataFrame:
    """Assign a keep or delete action to each `version_retention` row and each trainer folder.

    If a retained version's pointer is unreadable, it could refer to any of its model's folders,
    so all of them are kept.
    """
    protected_folders = retention.groupBy("model").agg(
        F.expr("collect_set(if(kept, trainer_dir, NULL)) AS needed"),
        F.expr("bool_or(kept AND checkpoint_uri IS NULL) AS in_doubt"),
    )
    folders = (
        summarize_trainer_folders(objects, models_folder)
        .join(protected_folders, "model")
        .selectExpr(
            "model",
            "'folder' AS kind",
            "name",
            "in_doubt OR array_contains(needed, name) AS kept",
            "objects",
            "size_bytes",
        )
    )
    versions = retention.selectExpr(
        "model", "'version' AS kind", "string(version) AS name", "kept"
    )
    return folders.unionByName(versions, allowMissingColumns=True).selectExpr(
        "model",
        "kind",
        "name",
        "if(kept, 'keep', 'delete') AS action",
        "objects",
        "size_bytes",
    )
