"""The games table, laid out for partition pruning by month and data skipping by game_id.

    year=2024/month=3/            files appended before the first compaction
    _compacted/rows-*/year=...    compacted snapshot, in a few files with disjoint id ranges
    _compacted/rows-*/_index/     min and max game_id of each compacted file
    appended-N/year=...           files appended since compaction N
    _current.json                 pointer to the active compacted and appended folders

Every file is sorted by game_id and uses small pages and a Bloom filter on that column.
"""

import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake import paths, schemas
from plylake.operators import skipping
from plylake.operators.ranges import partition_by_file_ranges
from plylake.relational import find_existing_keys
from plylake.scratch import ScratchDir, observe_metrics, write, write_with_metrics
from plylake.sources.tables import AppendTable, VersionedTable, empty

MONTH_COLUMNS = ["year", "month"]
GAMES_PER_FILE = 100_000

_SORT_COLUMNS = [*MONTH_COLUMNS, "game_id"]
_NULL_MONTH_PARTITION = (
    "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__"
)
_RANGE_INDEX_PATH = "_index/ranges"
# Estimated row size: a fixed cost for tags and other columns, plus a cost per ply.
_GAME_BYTES_EXPR = "1000 + 8 * greatest(least(ply_count, 10000), 0)"
_FILE_OPTIONS = {
    "parquet.bloom.filter.enabled#game_id": True,
    # A batch probes each filter with thousands of ids, and one false positive forces a file read.
    "parquet.bloom.filter.fpp#game_id": "0.000001",
    # Without adaptive sizing, even the smallest file would carry a 1 MB filter.
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number": 10,
    "parquet.page.row.count.limit": 1000,
    "orc.bloom.filter.columns": "game_id",
}


@dataclass(frozen=True)
class GameTable(AppendTable):
    """Append-only table of games, partitioned by month.

    Compaction copies the games from `base` into the table, after which `base` is no longer read.
    An unpartitioned folder, as left by other writers, stays unpartitioned until it is compacted.
    """

    schema: str = schemas.TABLES["silver_games"]

    @property
    def _published(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, file_format=self.file_format)

    def compactions(self) -> int:
        """Return the number of times the table has been compacted."""
        return self._published.marks().get("compactions", 0)

    def base_folders(self) -> list[str]:
        folders = self._published.folders()
        return folders[:-1] if folders else super().base_folders()

    def open_folder(self) -> str:
        return (self._published.folders() or [self.path])[-1]

    def _is_flat(self) -> bool:
        def has_match(pattern: str) -> bool:
            fs, glob_path = paths.resolve_hadoop_path(
                self.spark, f"{self.open_folder()}/{pattern}"
            )
            return bool(fs.globStatus(glob_path))

        is_flat = has_match("[^_.]*.*")
        if is_flat and has_match("year=*"):
            raise ValueError(
                f"{self.path} has files beside its months, which Spark would skip."
            )
        return is_flat

    def _locations(self) -> list[str]:
        self._is_flat()
        return super()._locations()

    def _write(
        self,
        games: DataFrame,
        folder: str,
        partition_cols: list[str],
        games_per_file: int,
    ) -> None:
        options = _FILE_OPTIONS | {
            "partitionBy": partition_cols,
            "maxRecordsPerFile": games_per_file,
        }
        write(games, folder, "append", self.file_format, **options)

    def append(self, df: DataFrame) -> int:
        """Append `df` to its month partitions, splitting large months across tasks by id range."""
        df = df.withColumns(
            {x: F.expr("bigint(NULL)") for x in MONTH_COLUMNS if x not in df.columns}
        )
        sort_cols = [name for name in _SORT_COLUMNS if name in df.columns]
        partitioned_df, observation = observe_metrics(df.repartitionByRange(*sort_cols))
        folder = self.open_folder()
        partition_cols = [] if self._is_flat() else MONTH_COLUMNS
        self._write(
            partitioned_df.sortWithinPartitions(*sort_cols),
            folder,
            partition_cols,
            GAMES_PER_FILE,
        )
        if partition_cols and not observation.get["rows"]:
            # An empty partitioned write produces no file, but a stream needs one to create its table.
            write(
                df.drop(*MONTH_COLUMNS).limit(0),
                f"{folder}/{_NULL_MONTH_PARTITION}",
                "append",
                self.file_format,
            )
        return observation.get["rows"]

    def _ids_near(self, folder: str, spans: list[skipping.KeySpan]) -> DataFrame:
        if not paths.exists(f"{folder}/{_RANGE_INDEX_PATH}"):
            return self._checked([folder], ["game_id"], merge_schema=False).select(
                "game_id"
            )
        schema = "file string, low string, high string"
        range_index = self.spark.read.schema(schema).parquet(
            f"{folder}/{_RANGE_INDEX_PATH}"
        )
        files = (
            skipping.filter_overlapping_ranges(range_index, spans)
            .select("file")
            .toArrow()["file"]
            .to_pylist()
        )
        locations = [f"{folder}/{file}" for file in files]
        return self.spark.read.load(locations, self.file_format, "game_id string")

    def stored_ids(self, games: DataFrame) -> DataFrame:
        """Return the game_ids in `games` that already exist in the table, in any month.

        Compacted files are pruned by their id range. In all remaining files, only pages that may
        contain a matching id are read. Raises an error if the table is unreadable.
        """
        spans = skipping.compute_key_spans(games, "game_id")
        scans = (self._ids_near(folder, spans) for folder in self._locations())
        candidate_ids = functools.reduce(
            DataFrame.union, scans, empty(self.spark, "game_id string")
        )
        candidate_ids = candidate_ids.where(skipping.within("game_id", spans))
        # Wrap the join key in an expression so Catalyst does not propagate the long filter across joins.
        return find_existing_keys(
            games, candidate_ids.selectExpr("game_id || '' AS game_id"), ["game_id"]
        )

    def _write_ranges(self, folder: str) -> int:
        """Read the files back, index their min and max game_id, and return the total game count."""
        ids = self.spark.read.load(
            folder, self.file_format, "game_id string"
        ).selectExpr("substring_index(_metadata.file_path, '/', -3) AS file", "game_id")
        agg_exprs = "min(game_id) AS low", "max(game_id) AS high", "count(*) AS games"
        file_stats = ids.groupBy("file").agg(*map(F.expr, agg_exprs))
        return (
            write_with_metrics(
                file_stats, f"{folder}/{_RANGE_INDEX_PATH}", games="sum(games)"
            )["games"]
            or 0
        )

    def _has_own_games(self) -> bool:
        is_copy = self._published.marks().get("is_copy")
        return not (self.read_appended() if is_copy else self.read()).isEmpty()

    def compact(self, source: "GameTable", games_per_file: int = GAMES_PER_FILE) -> int:
        """Replace this table with a compacted copy of `source` and return the game count.

        `source` may be this table. Each month is written to as few files as `games_per_file` allows.
        Readers see the previous snapshot, whose files are left untouched, until the write completes.
        Raises an error if games were added to `source` after it was read, as they would be lost.
        """
        if games_per_file < 1:
            raise ValueError("A file must be allowed at least one game.")
        games = source.read_checked("game_id")
        is_copy = source.path != self.path
        if is_copy and self._has_own_games():
            raise ValueError(f"The table at {self.path} has games of its own.")
        compaction_number = self.compactions() + 1
        compacted_dir = f"_compacted/rows-{uuid.uuid4().hex}"
        appended_dir = f"appended-{compaction_number}"
        folder = f"{self.path}/{compacted_dir}"
        with ScratchDir(self.spark, "compaction") as scratch:
            sorted_df = partition_by_file_ranges(
                games,
                "game_id",
                games_per_file,
                _GAME_BYTES_EXPR,
                scratch,
                MONTH_COLUMNS,
            )
            self._write(
                sorted_df.drop("first_row"), folder, MONTH_COLUMNS, games_per_file
            )

        written_count = self._write_ranges(folder)
        if written_count != source.read().count():
            raise RuntimeError(
                f"The table at {source.path} changed while it was being compacted."
            )
        paths.make_folder(f"{self.path}/{appended_dir}")
        metadata = {"compactions": compaction_number, "is_copy": is_copy}
        self._published.adopt([compacted_dir, appended_dir], games.schema, **metadata)
        return written_count
