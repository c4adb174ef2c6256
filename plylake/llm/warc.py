"""Read and write web pages as WARC 1.1 archives, with one gzip member per record.

Payloads are deduplicated: duplicates become revisit records that refer to the original response.
Reads and writes are streamed, so an archive never has to fit in memory.
"""

import base64
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plylake import paths
from plylake.llm.frames import join_salted
from plylake.llm.texts import iter_slices
from plylake.runtime import Batches, compute_bound_partitions, map_batches
from plylake.scratch import ScratchDir

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_GZIP_WBITS = 31
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_header(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP header and return its fields, keyed by lowercase name, and the body."""
    header, _, body = content.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _encode_record(page: dict) -> bytes:
    payload = page["payload"]
    digest = _payload_digest(page["payload"])
    refers_to = page["refers_to"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"] or _UNKNOWN_URL, safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _decode_record(record: bytes) -> dict:
    """Parse a record into a row. For a response, compute the payload size and verify its digest."""
    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(fields["content-length"])])
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = expected_digest if algorithm == "sha1" else None
    is_response = fields["warc-type"] == "response"
    digest = _payload_digest(payload) if is_response else expected_digest
    if expected_digest not in (None, digest):
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest."
        )
    return {
        "record_type": fields["warc-type"],
        "page_id": _get_int_field(fields, "page-id"),
        "refers_to": _get_int_field(fields, "refers-to-page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_bytes": (
            len(payload)
            if is_response
            else _get_int_field(http_headers, "content-length")
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, decompressed content) for each gzip member of a file."""
    start = position = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    with paths.open_file(path) as file:
        while chunk := memoryview(file.read(_READ_BYTES)):
            while chunk:
                parts.append(decompressor.decompress(chunk[:_INFLATE_BYTES]))
                consumed = min(len(chunk), _INFLATE_BYTES) - len(
                    decompressor.unused_data
                )
                chunk, position = chunk[consumed:], position + consumed
                if decompressor.eof:
                    yield start, position - start, b"".join(parts)
                    start, decompressor, parts = (
                        position,
                        zlib.decompressobj(_GZIP_WBITS),
                        [],
                    )
    if start != position:
        raise ValueError(f"{path} ends in the middle of a record.")


def _with_refers_to(pages: DataFrame, min_bytes: int, scratch: ScratchDir) -> DataFrame:
    """Add refers_to. Duplicates are matched by SHA-256, so payloads need not be co-located."""
    digests = scratch.keep(
        pages.where(
            f"page_id IS NOT NULL AND length(payload) >= {min_bytes}"
        ).selectExpr(
            "page_id",
            "xxhash64(payload) AS check",
            "unhex(sha2(payload, 256)) AS digest",
        )
    )
    originals = digests.groupBy("digest").agg(
        F.expr("max(page_id) AS refers_to"), F.expr("count(*) AS captures")
    )
    revisits = scratch.keep(
        join_salted(
            digests, originals.where("captures > 1"), "digest", "page_id", "inner"
        )
        .where("page_id != refers_to")
        .select("page_id", "check", "refers_to")
        .distinct()
    )
    hashed_pages = pages.withColumn("check", F.xxhash64("payload"))
    return hashed_pages.join(revisits, ["page_id", "check"], "left").drop("check")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: Column,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Eagerly write one record per (page_id, url, html) row and return (file, records, size_bytes).

    The payload is the UTF-8 encoded html, or empty if it is null. Among duplicate payloads of at
    least `min_revisit_bytes`, the row with the largest page_id is written as a response and the
    rest as revisits. Rows that tie for that id are all responses, as are rows with a null id. URLs
    are percent-encoded and default to about:blank. A null `fetched_at` defaults to the Unix epoch.

    Output rolls over to a new file once it reaches `file_bytes`. Files are written atomically, and
    a retried task overwrites its own files. File names are unique per call.
    """
    fetched_at_utc = F.convert_timezone(
        None, F.lit("UTC"), F.coalesce(fetched_at, F.timestamp_seconds(F.lit(0)))
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    output_dir = paths.qualify(pages.sparkSession, output_dir)
    prefix = f"{output_dir}/pages-{uuid.uuid4().hex[:12]}"

    def write_partition(batches: Batches) -> Batches:
        members = (
            zlib.compress(_encode_record(page), level, _GZIP_WBITS)
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
            for page in batch[row_slice].to_pylist()
        )
        for file_index, first_member in enumerate(members):
            file = f"{prefix}-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
            num_records = size = 0
            with paths.atomic_output(file, f"{output_dir}/_staging") as stream:
                for member in itertools.chain([first_member], members):
                    num_records, size = num_records + 1, size + stream.write(member)
                    if size >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [file], "records": [num_records], "size_bytes": [size]}
            )

    with ScratchDir(pages.sparkSession, "payloads") as scratch:
        rows = _with_refers_to(rows, min_revisit_bytes, scratch)
        manifest = map_batches(
            rows, write_partition, "file string, records bigint, size_bytes bigint"
        )
        return ScratchDir(pages.sparkSession, "archive-list").keep(manifest)


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the archives listed in the `file` column and return one row per record.

    Each row has the record's file, offset and compressed length; record_type, page_id, refers_to,
    url and date; and the payload_bytes and base32 SHA-1 payload_digest of the full payload.
    Responses include the payload if `with_payloads` is set. A truncated file or a digest mismatch
    raises an error.
    """

    def read_partition(batches: Batches) -> Batches:
        for file in itertools.chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            records, size = [], 0
            for offset, length, content in _iter_gzip_members(file):
                record = _decode_record(content) | {
                    "file": file,
                    "offset": offset,
                    "length": length,
                }
                records.append(record if with_payloads else record | {"payload": None})
                if (size := size + len(content)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, size = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    files = archives.select("file").repartition(
        compute_bound_partitions(archives.sparkSession)
    )
    return map_batches(files, read_partition, from_arrow_schema(_RECORD_SCHEMA))


def read_record(file: str, offset: int, length: int) -> dict:
    """Read a single record given the file, offset and compressed length from its index entry."""
    with paths.open_file(file) as reader:
        return _decode_record(
            zlib.decompress(reader.read_at(length, offset), _GZIP_WBITS)
        )
