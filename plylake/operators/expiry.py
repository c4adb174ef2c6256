"""File retention rules. Each classifier assigns a `reason` to keep or delete listed files.

Files last modified or used at or after `cutoff` are classified as 'recent' and retained.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.layout import SELFPLAY_PREFIX

EXPIRED_REASONS = ("superseded", "leftover", "retired", "replaced")

_CHUNK_RUN_ID_PATTERN = r"\A[0-9]{8}_[0-9]{6}(?=_chunk_[0-9]+\.npz\z)"
# Captures the table directory and the table copy that a file belongs to. Files written to a plain
# table before its first compaction have an empty copy name.
_TABLE_COPY_PATTERN = (
    r"(?s)\A(.*?)/(?:((?:_compacted/)?rows-[0-9a-f]{32}|appended-[0-9]+)/.*"
    r"|(?:year=[^/]*/month=[^/]*/)?\.?part-[^/]*|_replaced)\z"
)


def run_id(name: Column) -> Column:
    """Extract the run ID from a chunk file name, or return null for any other name."""
    return F.regexp_substr(name, F.lit(_CHUNK_RUN_ID_PATTERN))


def classify_shard_objects(
    objects: DataFrame, audit_df: DataFrame, replay_window: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add run_id and reason to a shard directory listing, where `name` is the relative path.

    `audit_df` holds each chunk's name and status. The current run is the latest whose chunks are
    all valid, so a corrupt or in-progress rebuild supersedes nothing. Self-play shards, chunks of
    the current and later runs, and paths in the small `replay_window` are always retained.
    """
    name, run = F.col("name"), F.col("run_id")
    runs = audit_df.groupBy(run_id(name).alias("run")).agg(
        F.expr("every(status = 'ok') AS sound")
    )
    current_run = runs.where("sound").agg(F.expr("coalesce(max(run), '')")).scalar()
    reason = (
        F.when(name.rlike(rf"\A{SELFPLAY_PREFIX}[^/]*\.npz\z"), "selfplay")
        .when(run >= current_run, "current")
        .when(F.col("in_window"), "window")
        .when(F.col("modified_at") >= cutoff, "recent")
        .when(run.isNotNull(), "superseded")
        .otherwise("leftover")
    )
    return (
        objects.join(
            F.broadcast(replay_window.selectExpr("path", "true AS in_window")),
            "path",
            "left",
        )
        .withColumn("run_id", run_id(name))
        .withColumn("reason", reason)
    )


def classify_by_age(
    objects: DataFrame, unused_since: Column, cutoff: datetime, reason: str
) -> DataFrame:
    """Label objects with `reason` if `unused_since` is before `cutoff`, otherwise 'recent'."""
    return objects.withColumn(
        "reason", F.when(unused_since < cutoff, reason).otherwise("recent")
    )


def with_table_copy(objects: DataFrame) -> DataFrame:
    """Filter to table data files and add the `table` and `copy` parsed from each path."""
    table, copy = (
        F.regexp_extract("path", _TABLE_COPY_PATTERN, group) for group in (1, 2)
    )
    return objects.withColumns({"table": table, "copy": copy}).where("table != ''")


def classify_table_copies(
    data_files: DataFrame, pointers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return (table, copy, reason) for the `with_table_copy` rows whose table is in `pointers`,
    which has the columns (table, in_use, published_at).

    A copy expires as a unit. Replacing it writes a marker file into it, so its latest modification
    time shows when it became unused. A copy newer than its table's pointer may still be published.
    """
    copies = data_files.groupBy("table", "copy").agg(
        F.max("modified_at").alias("touched_at")
    )
    reason = (
        F.when(F.array_contains("in_use", F.col("copy")), "current")
        .when(F.col("touched_at") >= cutoff, "recent")
        .when(F.expr("touched_at > published_at"), "unfinished")
        .otherwise("replaced")
    )
    return copies.join(pointers, "table").select(
        "table", "copy", reason.alias("reason")
    )


def with_action(classified_df: DataFrame) -> DataFrame:
    """Return (path, run_id, size_bytes, reason, action), where action is 'keep' or 'delete'."""
    action = F.when(F.col("reason").isin(*EXPIRED_REASONS), "delete").otherwise("keep")
    return classified_df.select(
        "path", "run_id", "size_bytes", "reason", action.alias("action")
    )


def summarize_plan(plan: DataFrame) -> DataFrame:
    """Return a retention plan's object count and total bytes per action and reason."""
    totals = F.expr("count(*) AS objects"), F.expr("sum(size_bytes) AS bytes")
    return plan.groupBy("action", "reason").agg(*totals).orderBy("action", "reason")
