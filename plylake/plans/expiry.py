"""Plan the cleanup of obsolete files left by rebuilds. This module does not delete anything."""

import json
import logging
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake import paths
from plylake.functions import fields
from plylake.layout import RETIRED_SHARDS, SHARDS
from plylake.operators import expiry, feed
from plylake.runtime import Batches, map_batches
from plylake.scratch import ScratchDir
from plylake.sources import files, manifest, shards, store
from plylake.sources.lake import Lake
from plylake.sources.tables import POINTER_FILE

log = logging.getLogger(__name__)

EXPIRY_PLAN = "reports/expiry"
RETENTION = timedelta(days=30)


def _filter_by_folder(objects: DataFrame, folder: str) -> DataFrame:
    relative_path = F.substr("path", F.lit(len(folder) + 1))
    return objects.where(F.col("path").startswith(folder)).withColumn(
        "name", relative_path
    )


def _classify_shard_folder(
    objects: DataFrame, folder: str, cutoff: datetime
) -> DataFrame:
    folder_objects = _filter_by_folder(objects, folder)
    chunks = folder_objects.where(expiry.run_id(F.col("name")).isNotNull())
    if "location" in chunks.columns:
        count, total_bytes = chunks.selectExpr(
            "count(*)", "coalesce(sum(size_bytes), 0)"
        ).first()
        chunks = chunks.repartition(
            files.estimate_task_count(objects.sparkSession, count, total_bytes), "path"
        )
    audited = shards.audit(chunks).withColumn("name", shards.file_name())
    replay_window = feed.replay_window(shards.filter_shards(objects, folder))
    return expiry.classify_shard_objects(folder_objects, audited, replay_window, cutoff)


def _read_table_pointers(objects: DataFrame) -> DataFrame:
    """Read table pointers after the listing, so copies published in between count as in use."""

    def read_pointers(batches: Batches) -> Batches:
        for batch in batches:
            pointers = (
                json.loads(paths.read_bytes(uri))
                for uri in batch["location"].to_pylist()
            )
            active_layers = pa.array(
                [pointer["layers"] for pointer in pointers], pa.list_(pa.string())
            )
            columns = {"table": batch["table"], "published_at": batch["modified_at"]}
            yield pa.record_batch(columns | {"in_use": active_layers})

    pointer_files = objects.where(
        F.col("path").endswith(f"/{POINTER_FILE}")
    ).selectExpr(
        f"left(path, length(path) - {len(POINTER_FILE) + 1}) AS table",
        "modified_at",
        "location",
    )
    schema = "table string, published_at timestamp, in_use array<string>"
    return map_batches(pointer_files, read_pointers, schema)


def _publish_plan(lake: Lake, classified: DataFrame) -> DataFrame:
    table = lake.table(EXPIRY_PLAN)
    table.replace(expiry.with_action(classified))
    expired = table.read().where("action = 'delete'")
    count, total_bytes = expired.selectExpr(
        "count(*)", "sum(CAST(size_bytes AS decimal(20)))"
    ).first()
    table.mark(freed_objects=count, freed_bytes=int(total_bytes or 0))
    log.info(
        "The plan in %s would free %d objects with %d bytes.",
        table.path,
        count,
        total_bytes or 0,
    )
    return table.read()


def plan_shard_expiry(
    lake: Lake, objects: DataFrame, plan_time: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Publish an expiry plan for the shard folder from a store listing that includes shard content.

    Each object gets a reason and an action; see `expiry.classify_shard_objects`. The table metadata
    records how many objects and bytes the plan would free. `plan_time` is an ISO 8601 timestamp.
    """
    cutoff = fields.parse_utc_time(plan_time) - retention
    return _publish_plan(
        lake, _classify_shard_folder(objects, shards.SHARD_FOLDER, cutoff)
    )


def plan_expiry(
    lake: Lake, plan_time: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Publish an expiry plan like `plan_shard_expiry`, but by listing the lake's actual files.

    Shards that are current in the manifest never expire. Besides the shard folder, the plan covers
    retired shards, old copies of replaced, merged and compacted tables, and staging files orphaned
    by lost tasks. Retention is measured from when a file stopped being used, so it must exceed both
    the longest-running read and the longest stream downtime.
    """
    cutoff = fields.parse_utc_time(plan_time) - retention
    modified_at = F.col("modified_at")
    with ScratchDir(lake.spark, "expiry") as scratch:
        objects = scratch.keep(store.list_lake_files(lake, scratch))
        manifest_entries = manifest.entries(lake).selectExpr(
            "file_name AS name", "retired_at", "retired_at IS NULL AS is_current"
        )
        is_protected = F.col("is_current") & F.col("reason").isin(
            *expiry.EXPIRED_REASONS
        )
        classified = (
            _classify_shard_folder(objects, f"{lake.bucket}/{SHARDS}/", cutoff)
            .join(manifest_entries, "name", "left")
            .withColumn(
                "reason", F.when(is_protected, "manifest").otherwise(F.col("reason"))
            )
        )

        retired = _filter_by_folder(objects, f"{lake.bucket}/{RETIRED_SHARDS}/").join(
            manifest_entries, "name", "left"
        )
        non_shards = objects.where(
            ~F.col("name").rlike(f"^({SHARDS}|{RETIRED_SHARDS})/")
        )
        staging_files = non_shards.where(
            F.col("name").rlike(r"(\A|/)_staging/[0-9a-f]{32}\.draft\z")
        )
        data_files = expiry.with_table_copy(non_shards)
        copies = scratch.keep(
            expiry.classify_table_copies(
                data_files, _read_table_pointers(non_shards), cutoff
            )
        )
        for df in (
            expiry.classify_by_age(
                retired, F.greatest(modified_at, "retired_at"), cutoff, "retired"
            ),
            expiry.classify_by_age(staging_files, modified_at, cutoff, "leftover"),
            data_files.join(copies, ["table", "copy"]),
        ):
            classified = classified.unionByName(df, allowMissingColumns=True)
        return _publish_plan(lake, classified)
