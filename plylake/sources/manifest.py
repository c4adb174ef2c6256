"""The manifest of a lake's training shards, which lets readers avoid listing the shard folder.

It has one row for every file name the folder has contained. Shard writers register their files once
they are complete. Shards added or removed externally are picked up by the next `take_in`.

`stored_at` is the file's modification time, used for change detection. `modified_at` orders shards
in the training window: it is the writing run's time, or else the file's, truncated to seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake import paths
from plylake.functions import fields
from plylake.operators import feed
from plylake.operators.feed import FeedSettings
from plylake.scratch import ScratchDir
from plylake.sources import files, pieces, shards
from plylake.sources.lake import Lake
from plylake.sources.tables import empty

EXTERNAL_WRITER = "outside"

_COLUMNS = (
    "file_name string, writer string, status string, samples bigint, size_bytes bigint, "
    f"stored_at timestamp, modified_at timestamp, retired_at timestamp, pieces {pieces.SPLIT_INDEX_TYPE}"
)
# An object store may report more precise timestamps in a listing than in a single-file lookup.
_CHANGE_TYPE_EXPR = """
    CASE WHEN found_at IS NULL THEN if(retired_at IS NULL, 'gone', NULL)
         WHEN size_bytes = found_bytes AND stored_at IN (found_at, date_trunc('second', found_at))
         THEN if(retired_at IS NULL, NULL, 'back')
         ELSE 'new' END"""


def _with_origin(lake: Lake, df: DataFrame) -> DataFrame:
    prefixes = {"path": shards.SHARD_FOLDER, "location": f"{lake.shards}/"}
    df = df.withColumns(
        {
            name: F.concat(F.lit(prefix), "file_name")
            for name, prefix in prefixes.items()
        }
    )
    return df.withColumn("origin", shards.origin())


def _upsert(lake: Lake, *dfs: DataFrame) -> int:
    updates_df = empty(lake.spark, _COLUMNS)
    for df in dfs:
        manifest_cols = [name for name in df.columns if name in updates_df.columns]
        updates_df = updates_df.unionByName(
            df.select(*manifest_cols), allowMissingColumns=True
        )
    return lake.manifest.merge(updates_df)


def entries(lake: Lake) -> DataFrame:
    """Return all manifest rows, including retired shards, with path, location and origin columns."""
    table = lake.manifest
    return _with_origin(
        lake, table.read() if table.exists() else empty(lake.spark, _COLUMNS)
    )


def current(lake: Lake) -> DataFrame:
    """Return the active (non-retired) shards. The folder is listed only if no manifest exists."""
    if not lake.manifest.exists():
        take_in(lake)
    return entries(lake).where("retired_at IS NULL")


def take_in(lake: Lake) -> int:
    """Sync the manifest with the shard folder and return the number of changed rows.

    New and modified files, including corrupt ones, are audited and recorded as external; no other
    files are opened. Missing shards are retired. Retired shards that an interrupted rebuild left in
    the folder are reactivated.
    """
    if not paths.exists(lake.shards) and not lake.manifest.exists():
        return 0
    with ScratchDir(lake.spark, "take-in") as scratch:
        listing = shards.list_shards(lake, scratch).selectExpr(
            "name AS file_name", "size_bytes AS found_bytes", "modified_at AS found_at"
        )
        joined_df = listing.join(entries(lake), "file_name", "full")
        changes_df, metrics = scratch.keep_measured(
            joined_df.withColumn("change", F.expr(_CHANGE_TYPE_EXPR)).dropna(
                subset="change"
            ),
            size="coalesce(sum(found_bytes), 0)",
        )
        if not metrics["rows"]:
            return 0
        new_df = _with_origin(
            lake, changes_df.where("change = 'new'").select(*listing.columns)
        )
        num_tasks = files.estimate_task_count(
            lake.spark, metrics["rows"], metrics["size"]
        )
        audited_df = new_df.join(
            shards.audit(new_df.repartition(num_tasks, "path")), "path"
        ).selectExpr(
            *("file_name", f"'{EXTERNAL_WRITER}' AS writer", "status", "samples"),
            "found_bytes AS size_bytes",
            "found_at AS stored_at",
            "date_trunc('second', found_at) AS modified_at",
        )
        retired_at = F.expr("if(change = 'gone', current_timestamp(), NULL)")
        existing_df = changes_df.where("change != 'new'").withColumn(
            "retired_at", retired_at
        )
        return _upsert(lake, audited_df, existing_df)


def record(
    lake: Lake,
    written_df: DataFrame,
    writer: str,
    run_time: str | None = None,
    supersedes: Column | None = None,
) -> int:
    """Upsert fully written shards into the manifest and return the number of shards retired.

    `written_df` has the columns file_name, samples, size_bytes, stored_at and optionally pieces.
    Other active shards matching the `supersedes` predicate are retired in the same commit, so no
    reader sees both generations. Their files are then moved to the retired shards folder.
    `run_time` is an ISO 8601 timestamp and defaults to each file's modification time.
    """
    run_at = F.lit(run_time and fields.parse_utc_time(run_time)).cast("timestamp")
    modified_at = F.date_trunc("second", F.coalesce(run_at, "stored_at"))
    new_df = written_df.withColumns(
        {"writer": F.lit(writer), "status": F.lit("ok"), "modified_at": modified_at}
    )
    if supersedes is None or not lake.manifest.exists():
        _upsert(lake, new_df)
        return 0
    retired_df = (
        current(lake).where(supersedes).join(written_df, "file_name", "left_anti")
    )
    _upsert(
        lake,
        new_df,
        retired_df.withColumn("retired_at", F.coalesce(run_at, F.current_timestamp())),
    )
    listing = retired_df.selectExpr(
        "file_name AS name", "location", "size_bytes", "stored_at AS modified_at"
    )
    retired_count, total_bytes = listing.selectExpr(
        "count(*)", "coalesce(sum(size_bytes), 0)"
    ).first()
    partitioned_df = listing.repartition(
        files.estimate_task_count(lake.spark, retired_count, total_bytes), "name"
    )
    if (
        retired_count
        and files.move_files(partitioned_df, lake.retired_shards) < retired_count
    ):
        take_in(lake)
    return retired_count


def get_shard_overview(lake: Lake, window: int = FeedSettings.window) -> DataFrame:
    """Return each shard's writer, audit status, retired flag and position in the replay window."""
    window_positions = feed.replay_window(current(lake), window).select(
        "path", "position"
    )
    return (
        entries(lake)
        .join(F.broadcast(window_positions), "path", "left")
        .selectExpr(
            *("file_name", "writer", "origin", "status", "samples", "modified_at"),
            "retired_at IS NOT NULL AS retired",
            "position AS window_position",
        )
    )
