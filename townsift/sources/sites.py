"""HTTP sources that turn a DataFrame of URLs into a DataFrame of responses.

A :class:`LiveSite` sends requests and a :class:`RecordedSite` replays a log of earlier ones, so a
job can be developed, tested and backfilled without touching the network. Both follow the same rules:

* any status outside 400 to 599 is a success and ends the fetch;
* a status in ``RETRYABLE_STATUSES`` is retried and records no error;
* any other status from 400 to 599 records ``http_error`` and is retried;
* a timeout or connection failure records ``transport_error`` and is retried.

A fetch that runs out of attempts reports its last recorded error, or ``retries_exhausted``. Failures
are returned as rows, so one bad URL never fails a job.
"""

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from itertools import count
from typing import Protocol, Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from townsift.functions.urls import split_offset
from townsift.operators.narrowing import narrowed
from townsift.operators.skew import is_broadcastable, salted_join
from townsift.sources.markup import Selection, read_pages, select_markup
from townsift.sources.scratch import resolve_hadoop_path, materialize, resolve_task_uri

# Status codes that indicate throttling or a transient server error.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
ERROR_STATUSES = range(400, 600)

HTTP_ERROR = "http_error"
TRANSPORT_ERROR = "transport_error"
RETRIES_EXHAUSTED = "retries_exhausted"

# Sends one GET: (url, headers, timeout) -> (status, body). Raises OSError if there is no response.
Request = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]
# Opens a connection that a task reuses for all of its requests.
Transport = Callable[[], AbstractContextManager[Request]]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts, request timeout and initial exponential backoff delay. Durations are in seconds."""

    attempts: int = 3
    timeout: float = 15.0
    backoff: float = 0.5

    def __post_init__(self):
        if self.attempts < 1 or self.timeout <= 0 or self.backoff < 0:
            raise ValueError(f"not a usable retry policy: {self}")


class Site(Protocol):
    """Interface for fetching live or recorded HTTP responses."""

    def under(self, endpoint: str) -> Self:
        """Return this site scoped for a caller whose URLs all start with ``endpoint``."""

    def resumable(self, spark: SparkSession, path: str) -> AbstractContextManager[Self]:
        """Return a context manager for fetching and storing that skips completed fetches after a crash."""

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Add ``attempts``, ``status``, ``error`` and ``body`` to a DataFrame with one row per ``url``."""

    def walk(
        self, start_offsets: DataFrame, page_size: int, selection: Selection
    ) -> DataFrame:
        """Paginate each distinct ``prefix`` from its ``start_offset``, which must be a multiple of ``page_size``.

        Pagination stops at the first page that fails or has no items matching ``selection``. The result
        has a row for every page up to and including that one: ``prefix``, ``start_offset``, ``error``
        and ``items``.
        """


def _is_success(status: Column) -> Column:
    return ~status.between(ERROR_STATUSES[0], ERROR_STATUSES[-1])


def _outcome(statuses: Sequence[Column]) -> list[Column]:
    """Derive ``attempts``, ``status`` and ``error`` from per-attempt statuses, up to the first success."""
    successes = [_is_success(status) for status in statuses]
    first_success = F.coalesce(
        *(F.when(success, attempt) for attempt, success in enumerate(successes, 1))
    )
    errors = [
        F.when(s.isNull(), TRANSPORT_ERROR).when(
            ~s.isin(*RETRYABLE_STATUSES), HTTP_ERROR
        )
        for s in statuses
    ]
    return [
        F.coalesce(first_success, F.lit(len(statuses))).alias("attempts"),
        F.coalesce(*map(F.when, successes, statuses), statuses[-1]).alias("status"),
        F.when(
            first_success.isNull(),
            F.coalesce(*reversed(errors), F.lit(RETRIES_EXHAUSTED)),
        ).alias("error"),
    ]


@dataclass(frozen=True)
class RecordedSite:
    """A site that replays a response log with the columns ``url``, ``attempt``, ``status`` and ``body``.

    Each URL's responses are replayed in attempt order, starting at ``first_attempt``. A missing row
    or a null status counts as a connection failure. No delays are applied.
    """

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()
    first_attempt: int = 1

    def under(self, endpoint: str) -> Self:
        return replace(
            self, responses=self.responses.where(F.col("url").startswith(endpoint))
        )

    def later(self) -> Self:
        """Return a copy that simulates the next run, after this run has exhausted its attempts."""
        return replace(self, first_attempt=self.first_attempt + self.policy.attempts)

    def resumable(self, spark: SparkSession, path: str) -> AbstractContextManager[Self]:
        return nullcontext(self)

    def fetch(self, urls: DataFrame) -> DataFrame:
        responses = self._answers(self.responses, urls, "url")
        return urls.join(responses, "url", "left").select(
            *urls.columns, *self._outcome(), "body"
        )

    def walk(
        self, start_offsets: DataFrame, page_size: int, selection: Selection
    ) -> DataFrame:
        """Replay pagination, finding each last page by gap detection to avoid one Spark job per page."""
        prefix, offset = split_offset(F.col("url"))
        recorded = (
            self._answers(
                self.responses.withColumn("prefix", prefix), start_offsets, "prefix"
            )
            .select(
                prefix.alias("prefix"),
                offset.alias("start_offset"),
                *self._outcome(),
                "body",
            )
            .where(F.col("start_offset") % page_size == 0)
            .drop("attempts", "status")
        )
        candidates = salted_join(
            recorded, start_offsets.withColumnRenamed("start_offset", "first"), "prefix"
        )
        candidates = candidates.where(F.col("start_offset") >= F.col("first")).drop(
            "first"
        )
        pages = materialize(select_markup(candidates, "body", items=selection))
        # Pagination stops at the lowest reachable page number that has no items.
        page_number = F.expr(f"start_offset div {int(page_size)}")
        non_empty = pages.where(F.size("items") > 0).select(
            "prefix", page_number.alias("page")
        )
        reachable = start_offsets.select("prefix", page_number.alias("page")).union(
            non_empty.select("prefix", F.col("page") + 1)
        )
        stop_offsets = materialize(
            reachable.join(non_empty, ["prefix", "page"], "left_anti")
            .groupBy("prefix")
            .agg(F.min("page").alias("page"))
            .select("prefix", (F.col("page") * page_size).alias("stop"))
        )
        missing_pages = (
            stop_offsets.withColumnRenamed("stop", "start_offset")
            .join(pages, ["prefix", "start_offset"], "left_anti")
            .withColumns(
                {
                    "error": F.lit(TRANSPORT_ERROR),
                    "items": F.array().cast(selection.spark_type),
                }
            )
        )
        visited_pages = salted_join(pages, stop_offsets, "prefix").where(
            F.col("start_offset") <= F.col("stop")
        )
        return visited_pages.drop("stop").unionByName(missing_pages)

    def _numbers(self) -> range:
        return range(self.first_attempt, self.first_attempt + self.policy.attempts)

    def _answers(
        self, responses: DataFrame, requested_keys: DataFrame, join_key: str
    ) -> DataFrame:
        """Return each requested URL's per-attempt statuses and first successful body. Other bodies are not shuffled.

        A small log is aggregated in full, because prefiltering by key would cost more than it saves.
        """
        attempt = F.col("attempt")
        status = F.col("status")
        if not is_broadcastable(responses):
            responses = narrowed(responses, requested_keys, join_key)
        return (
            responses.where(attempt.isin(*self._numbers()))
            .groupBy("url")
            .agg(
                *(
                    F.max(F.when(attempt == number, status)).alias(f"_status_{number}")
                    for number in self._numbers()
                ),
                F.min_by("body", F.when(_is_success(status), attempt)).alias("body"),
            )
        )

    def _outcome(self) -> list[Column]:
        return _outcome([F.col(f"_status_{number}") for number in self._numbers()])


@contextmanager
def http_transport(adapters: Mapping[str, object] | None = None) -> Iterator[Request]:
    """Yield a request function backed by one HTTP session, with optional ``requests`` adapters by URL prefix."""
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "fetching from a live site needs the 'requests' package on the executors"
        ) from error

    with requests.Session() as session:
        for prefix, adapter in (adapters or {}).items():
            session.mount(prefix, adapter)

        def send_request(
            url: str, headers: Mapping[str, str], timeout: float
        ) -> tuple[int, str]:
            try:
                response = session.get(url, headers=headers, timeout=timeout)
            except ValueError as error:
                raise OSError(f"cannot request {url!r}") from error
            if "charset" not in response.headers.get("Content-Type", "").lower():
                response.encoding = "utf-8"
            return response.status_code, response.text

        yield send_request


@dataclass(frozen=True)
class LiveSite:
    """A site that sends real HTTP requests with the caller's headers.

    Requests run in ``connections`` tasks, each using one connection and waiting ``pause`` seconds between
    fetches, so server load does not grow with cluster size. If ``journal`` is set to a shared folder URI,
    each completed fetch is cached there and the cache is checked before sending a request.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    policy: RetryPolicy = RetryPolicy()
    connections: int = 2
    pause: float = 1.0
    transport: Transport = http_transport
    sleep: Callable[[float], None] = time.sleep
    journal: str | None = None

    def under(self, endpoint: str) -> Self:
        return self

    @contextmanager
    def resumable(self, spark: SparkSession, path: str) -> Iterator[Self]:
        """Journal fetches under ``path``. On success, delete a new journal or mark a resumed one as done."""
        for journal_number in count():
            journal = f"{path}/_journal-{journal_number}"
            file_system, done_marker = resolve_hadoop_path(spark, f"{journal}/_DONE")
            if not file_system.exists(done_marker):
                break
        is_resumed = file_system.exists(done_marker.getParent())
        file_system.mkdirs(done_marker.getParent())
        yield replace(self, journal=resolve_task_uri(spark, journal))
        if is_resumed:
            file_system.create(done_marker).close()
        else:
            file_system.delete(done_marker.getParent(), True)

    def fetch(self, urls: DataFrame) -> DataFrame:
        def fetch_row(fetch_url: Callable, row: dict) -> Iterator[dict]:
            statuses, body = fetch_url(row["url"])
            yield {**row, "statuses": statuses, "body": body}

        schema = StructType(
            [*urls.schema, *StructType.fromDDL("statuses array<int>, body string")]
        )
        return self._send(urls, "url", fetch_row, schema).select(
            *urls.columns, *self._outcome(), "body"
        )

    def walk(
        self, start_offsets: DataFrame, page_size: int, selection: Selection
    ) -> DataFrame:
        def fetch_pages(fetch_url: Callable, row: dict) -> Iterator[dict]:
            for offset in count(row["start_offset"], page_size):
                statuses, body = fetch_url(f"{row['prefix']}{offset}")
                (items,) = read_pages(pa.array([body], pa.string()), [selection])[
                    0
                ].to_pylist()
                yield {
                    **row,
                    "start_offset": offset,
                    "statuses": statuses,
                    "items": items,
                }
                if not items:
                    return

        schema = StructType.fromDDL(
            "prefix string, start_offset bigint, statuses array<int>"
        )
        schema.add("items", selection.spark_type)
        pages = self._send(
            start_offsets.select("prefix", "start_offset"),
            "prefix",
            fetch_pages,
            schema,
        )
        return pages.select("prefix", "start_offset", *self._outcome(), "items").drop(
            "attempts", "status"
        )

    def _send(
        self,
        df: DataFrame,
        partition_key: str,
        process_row: Callable,
        schema: StructType,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self.transport() as send_request:
                fetch_counter = count()

                def fetch_with_rate_limit(
                    url: str,
                ) -> tuple[list[int | None], str | None]:
                    if next(fetch_counter) and self.pause:
                        self.sleep(self.pause)
                    return self._get_with_retries(send_request, url)

                fetch_url = (
                    _with_response_cache(fetch_with_rate_limit, self.journal)
                    if self.journal
                    else fetch_with_rate_limit
                )
                for batch in batches:
                    for row in batch.to_pylist():
                        for result in process_row(fetch_url, row):
                            yield pa.RecordBatch.from_pylist([result], arrow_schema)

        return df.repartition(self.connections, partition_key).mapInArrow(
            fetch_partition, schema
        )

    def _get_with_retries(
        self, send_request: Request, url: str
    ) -> tuple[list[int | None], str | None]:
        statuses = []
        for retry in range(self.policy.attempts):
            if retry:
                self.sleep(self.policy.backoff * 2 ** (retry - 1))
            try:
                status, body = send_request(url, self.headers, self.policy.timeout)
            except OSError:
                status, body = None, None
            statuses.append(status)
            if status is not None and status not in ERROR_STATUSES:
                return statuses, body
        return statuses, None

    def _outcome(self) -> list[Column]:
        return _outcome(
            [F.get("statuses", index) for index in range(self.policy.attempts)]
        )


def _with_response_cache(
    fetch_url: Callable[[str], tuple], cache_uri: str
) -> Callable[[str], tuple]:
    """Wrap ``fetch_url`` in a read-through cache that stores one file per URL under ``cache_uri``."""
    file_system, folder = FileSystem.from_uri(cache_uri)

    def fetch_with_cache(url: str) -> tuple:
        path = f"{folder}/{hashlib.sha256(url.encode()).hexdigest()}.json"
        try:
            with file_system.open_input_stream(path) as cache_file:
                return tuple(json.loads(cache_file.read()))
        except FileNotFoundError:
            response = fetch_url(url)
            temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as output:
            output.write(json.dumps(response).encode())
        file_system.move(temp_path, path)
        return response

    return fetch_with_cache
