"""File-based tables: exported inputs, append-only tables, and versioned tables with upserts.

Every table assumes a single writer at a time. `file_format` can be any Spark data source format.
"""

import functools
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plylake import paths, schemas
from plylake.relational import first_per_key, filter_new_rows
from plylake.runtime import parallelism
from plylake.scratch import write_with_metrics

POINTER_FILE = "_current.json"

_REPARTITION_MAX_FILES = 64
_REPARTITION_MAX_BYTES_PER_CORE = 128 << 20


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written yet."""


def exported_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def load(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Load the input table `name` from a folder of exported tables."""
    path = exported_path(data_dir, name, file_format)
    return spark.read.load(path, file_format, schemas.TABLES[name])


def resolve_data_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the data folders of the plain or versioned table at `path`."""
    return VersionedTable(spark, path).folders() or [path]


def read_table(
    spark: SparkSession, path: str, file_format: str, *columns: str
) -> DataFrame:
    """Read a plain or versioned table, optionally selecting `columns`. Raises if it is missing."""
    path = paths.qualify(spark, path)
    if not paths.exists(path):
        raise MissingTableError(f"There is no table at {path}.")
    versioned_table = VersionedTable(spark, path, file_format=file_format)
    df = (
        versioned_table.read()
        if versioned_table.exists()
        else spark.read.load(path, file_format)
    )
    return df.select(*columns) if columns else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Larger tables already have enough input splits and are not shuffled.
    """
    cores = parallelism(df.sparkSession)
    # DataFrame.inputFiles() would transfer every file name of a large table from the JVM.
    files = df._jdf.inputFiles()
    if not 0 < len(files) < min(cores, _REPARTITION_MAX_FILES):
        return df
    paths.mount_from_spark_config(df.sparkSession, files[0])
    total_bytes = sum(paths.info(unquote(file)).size for file in files)
    return (
        df.repartition(cores)
        if total_bytes < cores * _REPARTITION_MAX_BYTES_PER_CORE
        else df
    )


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def from_records(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as a summary. Missing keys are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table stored as a plain folder.

    `base` optionally points to existing data with the table's historical rows. It is read in place
    and never modified, so a lake can adopt a large table without copying it.
    """

    spark: SparkSession
    path: str
    schema: str
    base: str | None = None
    file_format: str = "parquet"

    def base_folders(self) -> list[str]:
        return (
            resolve_data_folders(self.spark, self.base)
            if self.base and paths.exists(self.base)
            else []
        )

    def open_folder(self) -> str:
        """Return the folder that new rows are appended to."""
        return self.path

    def _appended(self) -> list[str]:
        return list(filter(paths.exists, [self.open_folder()]))

    def _locations(self) -> list[str]:
        return self.base_folders() + self._appended()

    def exists(self) -> bool:
        return bool(self._locations())

    def _scan(self, locations: list[str]) -> DataFrame:
        """Scan each folder separately and union the results, since only some may be partitioned."""
        empty_df = empty(self.spark, self.schema)
        scans = [
            self.spark.read.load(location, self.file_format, self.schema)
            for location in locations
        ]
        return functools.reduce(DataFrame.unionByName, scans or [empty_df]).select(
            empty_df.columns
        )

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. A table that does not exist yet reads as empty."""
        return self._scan(self._locations())

    def read_appended(self) -> DataFrame:
        """Read only the appended rows, excluding those in `base`."""
        return self._scan(self._appended())

    def read_checked(
        self, *required_columns: str, merge_schema: bool = True
    ) -> DataFrame:
        """Read all rows with the merged schema of all files, filling missing columns with null.

        Fails if the table is missing, a file is unreadable, or no file has a required column.
        Without `merge_schema`, the schema is inferred from one file and others fail only when scanned.
        """
        locations = self._locations()
        if not locations:
            raise MissingTableError(f"There is no table at {self.path}.")
        return self._checked(locations, required_columns, merge_schema)

    def _checked(
        self, locations: list[str], required_columns: Iterable[str], merge_schema: bool
    ) -> DataFrame:
        df = empty(self.spark, self.schema)
        reader = self.spark.read.options(
            mergeSchema=merge_schema, ignoreCorruptFiles=False
        )
        for location in locations:
            try:
                stored_df = reader.load(location, self.file_format)
            except AnalysisException as error:
                # An interrupted first append leaves a folder with no data files.
                if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                    continue
                raise
            if missing_columns := sorted(
                set(required_columns) - set(stored_df.columns)
            ):
                raise ValueError(
                    f"The table at {location} lacks the columns {missing_columns}."
                )
            df = df.unionByName(stored_df, allowMissingColumns=True)
        return df

    def append(self, df: DataFrame) -> int:
        """Append `df`, which may add new columns, and return the number of rows written."""
        return write_with_metrics(df, self.path, "append", self.file_format)["rows"]

    def append_new(self, df: DataFrame, keys: list[str]) -> int:
        """Append only rows whose keys are not in the table yet, making the call idempotent."""
        return self.append(
            filter_new_rows(df, self.read(), keys) if self.exists() else df
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table with atomic commits, so readers always see a consistent snapshot.

    Parquet cannot be overwritten atomically or while it is being read, so every write goes to a
    new folder and is committed by swapping a small pointer file. The pointer also stores `marks`,
    writer metadata such as a high-water mark, which is committed atomically with the data.

    Upserts are merge-on-read: each merge writes only its own rows, as a new layer. A row replaces
    the older row with the same `keys`, or is summed with it if the table is `additive`. A row that
    matches the SQL condition `removed_when` is a tombstone for its key. When `max_layers` is
    exceeded, the newest layers are compacted into one, along with each preceding layer that is no
    larger than their combined size. This limits write amplification to a few rewrites per row.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    additive: bool = False
    removed_when: str | None = None
    max_layers: int = 8
    file_format: str = "parquet"

    @property
    def _pointer(self) -> str:
        return f"{self.path}/{POINTER_FILE}"

    def exists(self) -> bool:
        return paths.exists(self._pointer)

    def _current(self) -> dict[str, Any]:
        if not self.exists():
            return {"layers": {}, "marks": {}}
        current = json.loads(paths.read_bytes(self._pointer))
        row_counts = current.get("rows", {})
        return current | {
            "layers": {layer: row_counts.get(layer, 0) for layer in current["layers"]}
        }

    def marks(self) -> dict[str, Any]:
        return self._current()["marks"]

    def folders(self) -> list[str]:
        """Return the active data folders, oldest first. Others are old versions and can be expired."""
        return [f"{self.path}/{layer}" for layer in self._current()["layers"]]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        current = self._current()
        if not current["layers"]:
            raise MissingTableError(f"There is no table at {self.path}.")
        return self._live(
            self._combine(current["layers"], StructType.fromJson(current["schema"]))
        )

    def replace(self, df: DataFrame, **marks: Any) -> int:
        """Overwrite the data, schema and marks. Returns the number of rows written."""
        layer, row_count = self._write_layer(df)
        self._point_to({layer: row_count}, df.schema, marks)
        return row_count

    def merge(self, df: DataFrame, **marks: Any) -> int:
        """Upsert `df` (at most one row per key), creating the table if needed. Returns its row count."""
        current = self._current()
        layer, row_count = self._write_layer(df)
        layers = current["layers"] | {layer: row_count}
        if len(layers) > self.max_layers:
            layers = self._fold_newest(layers, df.schema)
        self._point_to(layers, df.schema, current["marks"] | marks)
        return row_count

    def adopt(self, layers: list[str], schema: StructType, **marks: Any) -> None:
        """Replace the table with subfolders the caller wrote. Without keys, all their rows are kept."""
        if not self.exists():
            self._note_replaced(self.path)
        self._point_to(dict.fromkeys(layers, 0), schema, marks)

    def mark(self, **marks: Any) -> None:
        """Update the marks without changing the data."""
        current = self._current()
        schema = StructType.fromJson(current["schema"])
        self._point_to(current["layers"], schema, current["marks"] | marks)

    def _write_layer(self, df: DataFrame) -> tuple[str, int]:
        layer = f"rows-{uuid.uuid4().hex}"
        metrics = write_with_metrics(
            df, f"{self.path}/{layer}", file_format=self.file_format
        )
        return layer, metrics["rows"]

    def _fold_newest(
        self, layers: dict[str, int], schema: StructType
    ) -> dict[str, int]:
        names, sizes, start = list(layers), list(layers.values()), self.max_layers - 1
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        # Keep tombstones as long as an older layer may still contain their keys.
        compacted = self._combine(names[start:], schema)
        layer, row_count = self._write_layer(
            compacted if start else self._live(compacted)
        )
        return {name: layers[name] for name in names[:start]} | {layer: row_count}

    def _note_replaced(self, folder: str) -> None:
        """Write a marker file whose mtime tells expiry plans when the folder was superseded."""
        paths.write_bytes(f"{folder}/_replaced", b"", f"{self.path}/_staging")

    def _point_to(
        self, layers: dict[str, int], schema: StructType, marks: dict[str, Any]
    ) -> None:
        for layer in self._current()["layers"].keys() - layers.keys():
            self._note_replaced(f"{self.path}/{layer}")
        pointer = dict(
            layers=list(layers), rows=layers, schema=schema.jsonValue(), marks=marks
        )
        paths.write_bytes(
            self._pointer, json.dumps(pointer).encode(), f"{self.path}/_staging"
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return (
            df.where(f"({self.removed_when}) IS NOT TRUE") if self.removed_when else df
        )

    def _combine(self, layers: Iterable[str], schema: StructType) -> DataFrame:
        folders = (f"{self.path}/{layer}" for layer in layers)
        df, *newer_layers = [
            self.spark.read.load(folder, self.file_format, schema) for folder in folders
        ]
        keys = list(self.keys)
        if not keys:
            df = functools.reduce(DataFrame.unionByName, newer_layers, df)
        elif newer_layers and self.additive:
            sum_exprs = [
                F.sum(name).alias(name) for name in schema.names if name not in keys
            ]
            df = (
                functools.reduce(DataFrame.union, newer_layers, df)
                .groupBy(*keys)
                .agg(*sum_exprs)
            )
        elif newer_layers:
            updates = _merge_layers(newer_layers, keys)
            df = df.join(updates, keys, "left_anti").unionByName(updates)
        return df.select(*schema.names)


def _merge_layers(layers: list[DataFrame], keys: list[str]) -> DataFrame:
    if len(layers) == 1:
        return layers[0]
    indexed_layers = [
        layer.withColumn("_layer", F.lit(index)) for index, layer in enumerate(layers)
    ]
    unioned = functools.reduce(DataFrame.union, indexed_layers)
    return first_per_key(unioned, keys, [F.desc("_layer")]).drop("_layer")
