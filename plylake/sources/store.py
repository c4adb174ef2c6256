"""List the files in the object store as rows shaped like the store_objects table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake import paths
from plylake.scratch import ScratchDir
from plylake.sources import files
from plylake.sources.lake import Lake

# Parallelize the listing over buckets, their top-level folders and the next level of subfolders.
_PARALLEL_LEVELS = 3


def _list_store_objects(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    listing = files.list_files(spark, folder, parallel_levels=_PARALLEL_LEVELS)
    return listing.withColumn("path", F.concat(F.lit(prefix), "name")).selectExpr(
        "path",
        "substring_index(path, '/', 1) AS bucket",
        "size_bytes",
        "date_trunc('second', modified_at) AS modified_at",
    )


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """List the files in every bucket (a folder directly under `root`). Raises if `root` is missing."""
    root = paths.qualify(spark, root)
    if not paths.exists(root):
        raise FileNotFoundError(f"There is no store at {root}.")
    return _list_store_objects(spark, root, "").where("path != bucket")


def list_lake_files(lake: Lake, scratch: ScratchDir) -> DataFrame:
    """List all files in the lake, each with its object store `path`."""
    listing = files.list_files(lake.spark, lake.root, True, _PARALLEL_LEVELS, scratch)
    return listing.withColumn("path", F.concat(F.lit(f"{lake.bucket}/"), "name"))


def list_model_objects(lake: Lake) -> DataFrame:
    """List the files in the lake's models folder, plus logged objects whose path matches none of them."""
    model_files = lake.publish(
        "reports/model_files",
        _list_store_objects(lake.spark, lake.models, lake.models_prefix),
    )
    logged_objects = lake.store_objects.read().drop("content")
    return model_files.unionByName(
        logged_objects.join(model_files, "path", "left_anti")
    )
