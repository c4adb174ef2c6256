"""Folder layout and table definitions of a data lake."""

import logging
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from plylake import paths, schemas
from plylake.layout import ARCHIVE, INBOX, MODELS, RETIRED_SHARDS, SHARDS
from plylake.sources.games import GameTable
from plylake.sources.tables import (
    AppendTable,
    MissingTableError,
    VersionedTable,
    exported_path,
)

log = logging.getLogger(__name__)

Table = TypeVar("Table", bound=AppendTable)


class Lake:
    """The folders and tables under `root`.

    `export` is an optional read-only folder of exported tables. The lake's append-only tables use
    these as base data and read them in place. The path is persisted in the lake.

    `games_format` is the file format of the games table and its export. It defaults to the format
    persisted in the lake, or Parquet if there is none.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export: str | None = None,
        games_format: str | None = None,
    ):
        self.spark = spark
        self.root = paths.qualify(spark, root)
        self.staging = f"{self.root}/_staging"
        self.export = self._settle_export(export and paths.qualify(spark, export))

        self.inbox = f"{self.root}/{INBOX}"
        self.archive = f"{self.root}/{ARCHIVE}"
        self.shards = f"{self.root}/{SHARDS}"
        self.retired_shards = f"{self.root}/{RETIRED_SHARDS}"
        self.models = f"{self.root}/{MODELS}"
        # Object store listings use the name of the lake's root folder as the bucket.
        self.bucket = self.root.rstrip("/").rpartition("/")[2]
        self.models_prefix = f"{self.bucket}/{MODELS}/"

        games_format = self._settle_format(games_format)
        self.games = self._input(
            "silver/games", "silver_games", games_format, GameTable
        )
        self.quarantine = AppendTable(
            spark, f"{self.root}/silver/quarantine", schemas.QUARANTINE
        )
        self.features = self.table("gold/features", keys=("game_id",))
        self.manifest = self.table("gold/manifest", keys=("file_name",))

        self.leaderboards = self._input("logs/leaderboards", "leaderboards")
        self.archive_responses = self._input(
            "logs/archive_responses", "archive_responses"
        )
        self.selfplay_positions = self._input(
            "logs/selfplay_positions", "selfplay_positions"
        )
        self.engine_games = self._input("logs/engine_games", "engine_games")
        self.arena_results = self._input("logs/arena_results", "challenger_games")
        self.store_objects = self._input("logs/store_objects", "store_objects")

        self.training_runs = self._input("registry/runs", "training_runs")
        self.own_runs = self.table("registry/own_runs", keys=("run_id",))
        self.model_versions = self._input("registry/versions", "model_versions")
        self.model_weights = self._input("registry/weights", "model_weights")
        self.alias_events = self._input("registry/alias_events", "alias_events")
        self.aliases = self.table(
            "registry/aliases",
            keys=("model", "alias"),
            removed_when="version IS NULL",
            max_layers=1,
        )

    def _settle_export(self, requested: str | None) -> str | None:
        """Resolve and persist the export path. Without it, existing games would be treated as new."""
        config_path = f"{self.root}/_export"
        persisted = (
            paths.read_bytes(config_path).decode()
            if paths.exists(config_path)
            else None
        )
        if requested and persisted and requested != persisted:
            raise ValueError(
                f"The lake at {self.root} starts from {persisted}, not from {requested}."
            )
        export = requested or persisted
        if export and not paths.exists(export):
            raise MissingTableError(f"There are no exported tables at {export}.")
        if export != persisted:
            paths.write_bytes(config_path, export.encode(), self.staging)
        return export

    def _settle_format(self, requested: str | None) -> str:
        """Resolve and persist the games file format. A table folder cannot mix formats."""
        config_path = f"{self.root}/_games_format"
        persisted = (
            paths.read_bytes(config_path).decode()
            if paths.exists(config_path)
            else "parquet"
        )
        if requested and requested != persisted:
            if paths.exists(f"{self.root}/silver/games"):
                raise ValueError(
                    f"The games at {self.root} are {persisted}, not {requested}."
                )
            if self.export and not paths.exists(
                exported_path(self.export, "silver_games", requested)
            ):
                raise MissingTableError(
                    f"There are no games as {requested} in {self.export}."
                )
            paths.write_bytes(config_path, requested.encode(), self.staging)
        return requested or persisted

    def _input(
        self,
        folder: str,
        name: str,
        file_format: str = "parquet",
        table_cls: type[Table] = AppendTable,
    ) -> Table:
        base_path = self.export and exported_path(self.export, name, file_format)
        path = f"{self.root}/{folder}"
        return table_cls(self.spark, path, schemas.TABLES[name], base_path, file_format)

    def tracked_runs(self) -> DataFrame:
        """Return one row per training run, preferring this lake's records over external ones."""
        external_df = self.training_runs.read()
        if not self.own_runs.exists():
            return external_df
        own_df = self.own_runs.read()
        return external_df.join(own_df, "run_id", "left_anti").unionByName(own_df)

    def table(self, folder: str, **options) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{folder}", **options)

    def publish(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite the table in `folder` with `df` and read it back."""
        table = self.table(folder)
        table.replace(df)
        return table.read()

    def report_problems(self, name: str, problems: DataFrame) -> DataFrame:
        """Publish `problems` to `reports/<name>` and log a warning if there are any."""
        table = self.table(f"reports/{name}")
        if count := table.replace(problems):
            log.warning(
                "%s: %d, listed in %s", name.replace("_", " "), count, table.path
            )
        return table.read()
