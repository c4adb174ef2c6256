"""Access to S3-compatible buckets, configured from the same `fs.s3a.*` settings as Spark."""

import hashlib
import hmac
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple, Protocol, Self
from urllib.parse import quote, unquote_plus, urlencode, urlsplit
from xml.etree import ElementTree

from pyarrow import fs

from plylake.web import FetchResult, RetryPolicy, http_get

_DEFAULT_REGION = "us-east-1"
# Hadoop credential config keys, mapped to their fallback environment variables.
_CREDENTIAL_ENV_VARS = {
    "access.key": "AWS_ACCESS_KEY_ID",
    "secret.key": "AWS_SECRET_ACCESS_KEY",
    "session.token": "AWS_SESSION_TOKEN",
}
_UNIX_EPOCH = datetime.fromtimestamp(0, UTC)


class ListingPage(NamedTuple):
    """A page of (key, size in bytes, modification time in microseconds) tuples, sorted by key.

    `last` is the last key or common prefix the page covers, or None on the final page.
    """

    objects: list[tuple[str, int, int]]
    last: str | None


class ObjectStore(Protocol):
    """Bucket interface required by `paths.mount`. Must be hashable, and is serialized to tasks."""

    can_page: bool

    def file_system(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow filesystem and the bucket's path within it."""

    def pages(self, prefix: str, after: str, recursive: bool) -> Iterator[ListingPage]:
        """Yield pages of objects whose keys start with `prefix` and sort after `after`.
        Keys with another slash after the prefix are skipped unless `recursive` is set.
        """


@dataclass(frozen=True)
class S3Bucket:
    """An S3 bucket. Without access keys, Arrow handles credential lookup and directory listing."""

    name: str
    endpoint: str | None = None
    region: str | None = None
    path_style: bool = False
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)
    get: Callable[[str, dict[str, str]], FetchResult] = http_get
    retries: RetryPolicy = RetryPolicy(attempts=5, first_wait=0.5)

    @classmethod
    def configured(cls, name: str, get_config: Callable[[str], str | None]) -> Self:
        """Build from per-bucket Hadoop config, falling back to global config, then AWS env vars."""

        def get_option(key: str) -> str | None:
            return (
                get_config(f"fs.s3a.bucket.{name}.{key}")
                or get_config(f"fs.s3a.{key}")
                or None
            )

        credentials = list(map(get_option, _CREDENTIAL_ENV_VARS))
        if not any(credentials):
            credentials = list(map(os.environ.get, _CREDENTIAL_ENV_VARS.values()))
        region = get_option("endpoint.region") or os.environ.get("AWS_REGION")
        endpoint = get_option("endpoint")
        if endpoint and "://" not in endpoint:
            ssl_disabled = (
                get_option("connection.ssl.enabled") or ""
            ).lower() == "false"
            endpoint = f"{'http' if ssl_disabled else 'https'}://{endpoint}"
        return cls(
            name,
            endpoint and endpoint.rstrip("/"),
            region or (_DEFAULT_REGION if endpoint else fs.resolve_s3_region(name)),
            (get_option("path.style.access") or "").lower() == "true",
            *credentials,
        )

    @property
    def can_page(self) -> bool:
        return bool(self.access_key and self.secret_key)

    def file_system(self) -> tuple[fs.FileSystem, str]:
        filesystem = fs.S3FileSystem(
            access_key=self.access_key,
            secret_key=self.secret_key,
            session_token=self.session_token,
            region=self.region,
            endpoint_override=self.endpoint,
            force_virtual_addressing=not self.path_style,
        )
        return filesystem, self.name

    def _url(self, query: dict[str, str]) -> str:
        endpoint = self.endpoint or f"https://s3.{self.region}.amazonaws.com"
        scheme, _, host = endpoint.partition("//")
        bucket_address = (
            f"{host}/{self.name}" if self.path_style else f"{self.name}.{host}/"
        )
        return f"{scheme}//{bucket_address}?{urlencode(sorted(query.items()), quote_via=quote)}"

    def signed_headers(self, url: str, now: datetime) -> dict[str, str]:
        """Return AWS Signature Version 4 headers for a GET. The URL's query must be sorted."""
        url_parts = urlsplit(url)
        timestamp = f"{now:%Y%m%dT%H%M%SZ}"
        payload_hash = hashlib.sha256().hexdigest()
        headers = {
            "host": url_parts.netloc,
            "x-amz-content-sha256": payload_hash,
            "x-amz-date": timestamp,
        }
        if self.session_token:
            headers["x-amz-security-token"] = self.session_token
        header_lines = [f"{name}:{value}" for name, value in headers.items()]
        header_names = ";".join(headers)
        canonical_request = "\n".join(
            [
                "GET",
                url_parts.path,
                url_parts.query,
                *header_lines,
                "",
                header_names,
                payload_hash,
            ]
        )
        scope = f"{timestamp[:8]}/{self.region}/s3/aws4_request"
        request_hash = hashlib.sha256(canonical_request.encode()).hexdigest()
        key = f"AWS4{self.secret_key}".encode()
        for part in (
            *scope.split("/"),
            f"AWS4-HMAC-SHA256\n{timestamp}\n{scope}\n{request_hash}",
        ):
            key = hmac.digest(key, part.encode(), "sha256")
        auth_params = f"Credential={self.access_key}/{scope},SignedHeaders={header_names},Signature={key.hex()}"
        return headers | {"authorization": f"AWS4-HMAC-SHA256 {auth_params}"}

    def _listing(self, query: dict[str, str]) -> ElementTree.Element:
        url = self._url(query)
        (status, body), _ = self.retries.persist(
            lambda: self.get(url, self.signed_headers(url, datetime.now(UTC)))
        )
        if status != 200:
            raise OSError(
                f"Listing the bucket {self.name} failed with status {status}."
            )
        return ElementTree.fromstring(body)

    def pages(self, prefix: str, after: str, recursive: bool) -> Iterator[ListingPage]:
        query = {
            "list-type": "2",
            "encoding-type": "url",
            "prefix": prefix,
            "start-after": after,
        }
        if not recursive:
            query["delimiter"] = "/"
        while True:
            listing = self._listing(query)
            objects = list(map(_parse_listing_entry, listing.iterfind("{*}Contents")))
            if listing.findtext("{*}IsTruncated") != "true":
                yield ListingPage(objects, None)
                return
            common_prefixes = listing.iterfind("{*}CommonPrefixes/{*}Prefix")
            if page_keys := [key for key, _, _ in objects] + [
                unquote_plus(x.text) for x in common_prefixes
            ]:
                yield ListingPage(objects, max(page_keys))
            query["continuation-token"] = listing.findtext("{*}NextContinuationToken")


def _parse_listing_entry(entry: ElementTree.Element) -> tuple[str, int, int]:
    key, size, modified = (
        entry.findtext(f"{{*}}{tag}") for tag in ("Key", "Size", "LastModified")
    )
    modified_micros = (datetime.fromisoformat(modified) - _UNIX_EPOCH) // timedelta(
        microseconds=1
    )
    return unquote_plus(key), int(size), modified_micros
