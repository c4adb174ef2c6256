"""Single-file I/O on any filesystem supported by both Spark and Arrow. Usable on executors."""

import functools
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

from plylake.object_store import ObjectStore, S3Bucket

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Buckets mounted in this process, keyed by "scheme://name". `map_batches` propagates them to tasks.
mounted: dict[str, ObjectStore] = {}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`. Driver only."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mount(bucket: str, store: ObjectStore) -> None:
    """Register `store` as the backend for locations under `bucket`, such as "gs://name"."""
    mounted[bucket] = store


def mount_from_spark_config(spark: SparkSession, location: str) -> None:
    """Mount an s3a location's bucket using the endpoint and credentials configured in Spark."""
    uri = _URI_PATTERN.fullmatch(location)
    if (
        uri
        and uri["scheme"] == "s3a"
        and (bucket := f"s3a://{uri['host']}") not in mounted
    ):
        mount(
            bucket,
            S3Bucket.configured(uri["host"], spark._jsc.hadoopConfiguration().get),
        )


def find_mounted_store(location: str) -> tuple[ObjectStore | None, str]:
    """Return the mounted store for `location` (or None) and the object key."""
    if not (uri := _URI_PATTERN.fullmatch(location)):
        return None, location
    return mounted.get(f"{uri['scheme']}://{uri['host']}"), (uri["path"] or "/")[1:]


def qualify(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI so that Spark and Arrow resolve it identically."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    location = filesystem.makeQualified(hadoop_path).toString()
    mount_from_spark_config(spark, location)
    return location


@functools.cache
def _get_remote_filesystem(
    scheme: str, host: str, store: ObjectStore | None
) -> tuple[fs.FileSystem, str]:
    if store:
        return store.file_system()
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for `location`. The path is not URL-decoded."""
    uri = _URI_PATTERN.fullmatch(location)
    if uri is None:
        return fs.LocalFileSystem(), os.path.abspath(location)
    if uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"]
    filesystem, root = _get_remote_filesystem(
        uri["scheme"], uri["host"] or "", find_mounted_store(location)[0]
    )
    return filesystem, root.rstrip("/") + (uri["path"] or "")


def info(location: str) -> fs.FileInfo:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path)


def exists(location: str) -> bool:
    return info(location).type != fs.FileType.NotFound


def make_folder(location: str) -> None:
    filesystem, path = resolve(location)
    filesystem.create_dir(path)


def _make_parent(location: str) -> None:
    """Create the parent directory, except on object stores, where it wastes a request per file."""
    filesystem, path = resolve(location)
    if filesystem.type_name not in ("s3", "gcs"):
        filesystem.create_dir(path.rpartition("/")[0])


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    with open_file(location) as file:
        return file.read()


def move(location: str, target: str) -> None:
    """Move a file within its filesystem, creating the target's parent directory if needed."""
    filesystem, path = resolve(location)
    _make_parent(target)
    filesystem.move(path, resolve(target)[1])


@contextmanager
def atomic_output(location: str, staging: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that is committed atomically to `location` on success.

    Each attempt writes its own temporary file in `staging`, so retried or speculative tasks cannot
    interleave their writes, and a lost executor leaves no partial file in the target directory.
    """
    temp_location = f"{staging}/{uuid.uuid4().hex}.draft"
    _make_parent(temp_location)
    filesystem, temp_path = resolve(temp_location)
    try:
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            yield stream
        move(temp_location, location)
    except BaseException:
        if exists(temp_location):
            filesystem.delete_file(temp_path)
        raise


def write_bytes(location: str, content: bytes, staging: str) -> None:
    with atomic_output(location, staging) as stream:
        stream.write(content)
