"""Helpers for building small test tables and comparing results."""

import io
import math
import re
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from plylake import paths, schemas
from plylake.sources.tables import from_records

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
_NESTED_COLUMN_TYPES = {
    "params": pa.map_(pa.string(), pa.string()),
    "metrics": pa.map_(pa.string(), pa.float64()),
    "epochs": pa.list_(
        pa.struct(
            {"epoch": pa.int32(), "loss": pa.float64(), "checkpoint_uri": pa.string()}
        )
    ),
}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def table(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema from dicts that may omit columns."""
    return from_records(spark, records, schemas.TABLES[table_name])


def export(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Tables not provided are written empty."""
    for table_name, ddl in schemas.TABLES.items():
        flat_ddl, has_nested, _ = ddl.partition(", params ")
        columns = {
            column: _ARROW_TYPES[dtype]
            for column, dtype in map(str.split, flat_ddl.split(", "))
        }
        schema = pa.schema(columns | (_NESTED_COLUMN_TYPES if has_nested else {}))
        arrow_table = pa.Table.from_pylist(tables.get(table_name, []), schema)
        pq.write_table(arrow_table, folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def _to_hashable(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _row_sort_key(row: tuple) -> list:
    return [(x is None, round(x, 6) if isinstance(x, float) else x) for x in row]


def rows(result: DataFrame | pa.Table | list[tuple], *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`."""
    if isinstance(result, DataFrame):
        result = result.select(*(columns or result.columns)).toArrow()
    if isinstance(result, pa.Table):
        column_names = columns or result.column_names
        result = zip(*(result[name].to_pylist() for name in column_names), strict=True)
    return sorted((tuple(map(_to_hashable, row)) for row in result), key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and right is not None:
                assert math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9), (
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (actual_row, expected_row)
    assert len(actual) == len(expected)


def local(location: str) -> Path:
    return Path(paths.resolve(location)[1])


def files_in(folder: str) -> dict[str, bytes]:
    root = local(folder)
    return {
        str(x.relative_to(root)): x.read_bytes() for x in root.rglob("*") if x.is_file()
    }


def write_files(folder: str, contents: dict[str, str | bytes]) -> None:
    for name, content in contents.items():
        path = local(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def pgn(moves: str = "1. e4 e5 1-0", **tags: str) -> str:
    return (
        "".join(f'[{name} "{value}"]\n' for name, value in tags.items())
        + f"\n{moves}\n\n"
    )


def pgn_with_link(game_id: object, moves: str = "1. e4 e5 1-0", **tags: str) -> str:
    return pgn(moves, Link=f"https://example.org/game/{game_id}", **tags)


def make_shard_arrays(num_samples: int, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {
        "states": (rng.random((num_samples, 12, 8, 8)) < 0.03).astype(np.int8),
        "policies": rng.integers(0, 4408, num_samples, dtype=np.int32),
        "values": rng.integers(-1, 2, num_samples).astype(np.float32),
    }


def serialize_shard(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    return buffer.getvalue()


def _parse_shard(content: bytes | None) -> tuple[str, list[tuple] | None]:
    try:
        arrays = dict(np.load(io.BytesIO(content)))
    except (EOFError, zipfile.BadZipFile):
        return "unreadable", None
    if not arrays.keys() >= {"states", "policies", "values"}:
        return "missing_array", None
    states = arrays["states"]
    policies = arrays["policies"]
    values = arrays["values"]
    if (
        states.shape[1:] != (12, 8, 8)
        or not states.shape[:1] == policies.shape == values.shape
    ):
        return "bad_shape", None
    samples = list(zip(states, policies.tolist(), values.tolist(), strict=True))
    return "ok" if samples else "empty", samples


def load_reference_shards(data_dir: str) -> dict[str, tuple[str, list[tuple] | None]]:
    """Load each shard with NumPy and map its path to its status and (state, policy, value) samples."""
    return {
        obj["path"]: _parse_shard(obj["content"])
        for obj in sorted(
            read_rows(data_dir, "store_objects"), key=lambda row: row["path"]
        )
        if re.fullmatch(r"game-lake/gold/tensors/[^/]*\.npz", obj["path"])
    }
