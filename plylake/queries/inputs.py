"""Shared input loaders and temporary lake setup for the queries."""

from pyspark.sql import DataFrame, SparkSession

from plylake.layout import BUCKET
from plylake.scratch import new_temp_path
from plylake.sources import shards
from plylake.sources.lake import Lake
from plylake.sources.tables import load, repartition_if_small

# Run timestamp for queries against a temporary lake. Fixed so that results are reproducible.
RUN_TIME = "2025-01-15T02:00:00"


def create_temp_lake(spark: SparkSession, data_dir: str | None = None) -> Lake:
    """Create a temporary lake, seeded from the export in `data_dir` if given, otherwise empty."""
    return Lake(spark, f"{new_temp_path(spark, 'lake')}/{BUCKET}", export=data_dir)


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "silver_games")


def load_games_for_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(games(spark, data_dir))


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "bronze_files"))


def load_shard_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return shards.filter_shards(load(spark, data_dir, "store_objects"))
