"""Clients for the game site, backed by live HTTP requests or a table of recorded responses."""

import itertools
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake import schemas
from plylake.relational import first_per_key, top_per_key
from plylake.runtime import (
    Batches,
    compute_bound_partitions,
    extend_schema,
    map_batches,
)
from plylake.schemas import REQUEST_KEY
from plylake.web import FetchResult, RetryPolicy, http_get

_ACCOUNT_MONTH_KEY = ["account", "year", "month"]
_RESPONSE_SCHEMA = pa.schema(
    {
        "status": pa.int32(),
        "body": pa.binary(),
        "fetched_at": pa.int64(),
        "attempts": pa.int32(),
    }
)


class Site(Protocol):
    def snapshots(self) -> DataFrame:
        """Return leaderboard responses with snapshot_id, fetched_at, status and payload."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each (username, year, month), returning its attempt count and the last attempt's
        status, body and fetched_at. The status is null if the site did not respond."""


def _execute_requests(
    requests: DataFrame,
    make_request_fn: Callable[[dict], Callable[[], tuple]],
    retry_policy: RetryPolicy,
) -> DataFrame:
    """Run requests on the executors, with retries. `make_request_fn(request)` returns a callable
    that makes one attempt per call and returns (status, body, timestamp in microseconds).
    """

    def fetch_partition(batches: Batches) -> Batches:
        for batch in batches:
            schema = pa.unify_schemas(
                [batch.select(REQUEST_KEY).schema, _RESPONSE_SCHEMA]
            )
            for request in batch.to_pylist():
                response, attempts = retry_policy.persist(make_request_fn(request))
                row = request | dict(
                    zip(_RESPONSE_SCHEMA.names, (*response, attempts), strict=True)
                )
                yield pa.RecordBatch.from_pylist([row], schema)

    response_ddl = "status int, body binary, fetched_at bigint, attempts int"
    responses = map_batches(
        requests, fetch_partition, extend_schema(requests, REQUEST_KEY, response_ddl)
    )
    return responses.withColumn("fetched_at", F.timestamp_micros("fetched_at"))


def _with_account_key(df: DataFrame) -> DataFrame:
    return df.withColumn("account", F.lower("username"))


@dataclass(frozen=True)
class RecordedSite:
    """Serves the latest recorded response for each request."""

    leaderboards: DataFrame
    responses: DataFrame

    def snapshots(self) -> DataFrame:
        return self.leaderboards

    def _with_recorded(self, requests: DataFrame, recorded: DataFrame) -> DataFrame:
        num_partitions = compute_bound_partitions(requests.sparkSession)
        keyed_requests = _with_account_key(requests.select(*REQUEST_KEY)).repartition(
            num_partitions, *_ACCOUNT_MONTH_KEY
        )
        return keyed_requests.join(
            recorded.drop("username"), _ACCOUNT_MONTH_KEY, "left"
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        newest_first = [F.desc("fetched_at"), F.desc("response_id")]
        latest = first_per_key(
            _with_account_key(self.responses), _ACCOUNT_MONTH_KEY, newest_first
        )
        return self._with_recorded(requests, latest).selectExpr(
            *REQUEST_KEY,
            "status",
            "binary(body) AS body",
            "fetched_at",
            "1 AS attempts",
        )


@dataclass(frozen=True)
class ReplayedSite(RecordedSite):
    """Replays a request's recorded responses in chronological order, one per attempt.

    The last response repeats, and a request with no recorded responses always times out.
    """

    retries: RetryPolicy = RetryPolicy(first_wait=0)

    def fetch(self, requests: DataFrame) -> DataFrame:
        def make_request_fn(request: dict) -> Callable[[], tuple]:
            recorded = [
                (x["status"], x["body"], x["micros"])
                for x in request["responses"] or []
            ]
            last = recorded[-1] if recorded else (None, None, None)
            return itertools.chain(recorded, itertools.repeat(last)).__next__

        oldest_first = ["fetched_at", "response_id"]
        max_attempts = self.retries.attempts
        earliest = top_per_key(
            _with_account_key(self.responses),
            _ACCOUNT_MONTH_KEY,
            oldest_first,
            max_attempts,
        )
        response_fields = (
            "position, status, binary(body) AS body, unix_micros(fetched_at) AS micros"
        )
        response_history = earliest.groupBy(*_ACCOUNT_MONTH_KEY).agg(
            F.expr(f"sort_array(collect_list(struct({response_fields}))) AS responses")
        )
        return _execute_requests(
            self._with_recorded(requests, response_history),
            make_request_fn,
            self.retries,
        )


@dataclass(frozen=True)
class HttpSite:
    """Fetches over HTTP from the executors, with at most `connections` concurrent requests.

    `archive_url` is a format string with the fields username, year and month. A connection stays
    idle during retry backoff, which also throttles new requests when the site is overloaded.
    """

    spark: SparkSession
    leaderboard_url: str
    archive_url: str
    connections: int = 8
    get: Callable[[str], FetchResult] = http_get
    retries: RetryPolicy = RetryPolicy()

    def snapshots(self) -> DataFrame:
        (status, body), _ = self.retries.persist(lambda: self.get(self.leaderboard_url))
        payload = body.decode(errors="replace") if isinstance(body, bytes) else body
        now = datetime.now(UTC)
        snapshot = (int(now.timestamp()), now, status, payload)
        return self.spark.createDataFrame([snapshot], schemas.TABLES["leaderboards"])

    def fetch(self, requests: DataFrame) -> DataFrame:
        get, archive_url = self.get, self.archive_url

        def make_request_fn(request: dict) -> Callable[[], tuple]:
            encoded_username = quote(request["username"], safe="")
            url = archive_url.format_map(request | {"username": encoded_username})
            return lambda: (*get(url), time.time_ns() // 1000)

        partitioned_requests = requests.select(*REQUEST_KEY).repartition(
            self.connections
        )
        return _execute_requests(partitioned_requests, make_request_fn, self.retries)
