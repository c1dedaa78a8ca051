"""Web API response sources: live over HTTP, or replayed from a table of recorded responses.

Both return raw response bodies with the same columns, so jobs can use them interchangeably.
"""

from __future__ import annotations

import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import utc_now
from tidewater.operators.columns import union_by_name
from tidewater.operators.envelopes import parse_envelopes
from tidewater.operators.keyed import null_safe_join, latest_per_key
from tidewater.storage.scratch import materialize

PAGE_QUERY = "?page="

_PAGE_PATH_PATTERN = r"(?s)\A(.*)\?page=([1-9][0-9]{0,17})\z"
_PAGE_STATUS_EXPR = """
    CASE WHEN response_id IS NULL THEN 'unanswered'
         WHEN records IS NULL THEN 'failed'
         WHEN size(records) = 0 THEN 'empty'
         ELSE 'records' END AS page_status"""


class IncompletePaginationError(OSError):
    """Raised when repeated page failures prevent pagination from finding the end of a collection."""


def _with_page_status(pages: DataFrame) -> DataFrame:
    """Add `page_status` and `record_count`."""
    return parse_envelopes(pages).selectExpr(
        *pages.columns, _PAGE_STATUS_EXPR, "array_size(records) AS record_count"
    )


class ResponseSource(Protocol):
    """Provides `tries`, `response_id` and `response_body` for API requests. Ids increase with the page number."""

    spark: SparkSession

    def pages(self, collection: str) -> DataFrame:
        """Return one row per `request_path` of the form COLLECTION?page=N, with its response."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add the response for each row's `request_path`. The id and body are null if there is no response."""


def get_latest_attempts(responses: DataFrame) -> DataFrame:
    """Return the latest attempt per extract and request path, with the attempt count as `tries`."""
    attempts = responses.select(
        "extract_no", "request_path", "response_id", "response_body"
    )
    return latest_per_key(
        attempts, ["extract_no", "request_path"], ["response_id"], count_as="tries"
    )


class RecordedResponseSource:
    """Replays one extract from a table of recorded responses, defaulting to the latest."""

    def __init__(self, responses: DataFrame, extract_no: int | None = None):
        if extract_no is None:
            extract_no = responses.agg(F.max("extract_no")).first()[0]
        self.spark = responses.sparkSession
        self._responses = responses.filter(F.col("extract_no") == extract_no)

    def pages(self, collection: str) -> DataFrame:
        """Return the latest attempt for each page of a collection."""
        pages = self._responses.filter(
            F.col("request_path").startswith(collection + PAGE_QUERY)
        )
        return get_latest_attempts(pages).drop("extract_no")

    def crawl(self) -> DataFrame:
        """Return the pages of all collections with `collection_path`, `page_no`, `page_status` and `record_count`.

        Any page that is not 'empty' implies a request for the next page, which is marked 'unanswered' if not recorded.
        """
        attempts = self._responses.filter(
            F.col("request_path").rlike(_PAGE_PATH_PATTERN)
        ).drop("extract_no")
        collection, page_no = (
            F.regexp_extract("request_path", _PAGE_PATH_PATTERN, group)
            for group in (1, 2)
        )
        pages = latest_per_key(attempts, ["request_path"], ["response_id"])
        pages = pages.withColumns(
            {"collection_path": collection, "page_no": page_no.cast("bigint")}
        )
        pages = materialize(_with_page_status(pages))
        join_keys = ["collection_path", "page_no"]
        next_pages = pages.filter("page_status <> 'empty'").selectExpr(
            "collection_path", "page_no + 1 AS page_no"
        )
        missing = next_pages.join(
            pages.select(join_keys), join_keys, "left_anti"
        ).withColumn("page_status", F.lit("unanswered"))
        return union_by_name([pages, missing])

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Join each request to its latest attempt, selected by id alone so that bodies are shuffled only once."""
        latest_attempts = self._responses.groupBy("request_path").agg(
            F.count("*").alias("tries"), F.max("response_id").alias("response_id")
        )
        joined_df = null_safe_join(
            requests, latest_attempts, ["request_path"], "left"
        ).fillna({"tries": 0})
        bodies = self._responses.select("response_id", "response_body")
        return joined_df.join(bodies, "response_id", "left").select(
            *joined_df.columns, "response_body"
        )


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> str:
    """Send a GET request and return the body, even for client errors such as 404. Raise on 429 and 5xx responses."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error:
        if (
            error.code == HTTPStatus.TOO_MANY_REQUESTS
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        ):
            raise
        response = error
    with response:
        return response.read().decode(errors="replace")


@dataclass(frozen=True)
class Endpoint:
    """A web API's base URL, auth headers, timeout and retry policy."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_tries: int = 3
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 60.0
    transport: Callable[[str, Mapping[str, str], float], str] = http_get

    def ask(self, path: str) -> tuple[int, str | None]:
        """Request a path with exponential backoff. Return the attempt count and the body (None if all attempts fail).

        Links come from API responses, so only absolute paths are followed. Anything else could leak the auth
        headers to another host.
        """
        if not path.startswith("/"):
            return 0, None
        for attempt in range(1, self.max_tries + 1):
            try:
                return attempt, self.transport(
                    self.base_url.rstrip("/") + path, self.headers, self.timeout_seconds
                )
            except (OSError, HTTPException):
                if attempt < self.max_tries:
                    time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        return self.max_tries, None


class LiveResponseSource:
    """Calls an endpoint from at most `connections` concurrent tasks, regardless of how many steps share the source.

    Request paths are deduplicated, and responses are checkpointed to the shared folder before they are read, so
    neither DataFrame reuse nor executor loss repeats completed requests.
    """

    _ANSWERS_PER_BATCH = 64

    def __init__(
        self,
        spark: SparkSession,
        endpoint: Endpoint,
        connections: int = 16,
        patience: int = 64,
    ):
        """Pagination of a collection stops after `patience` consecutive failed or unanswered pages."""
        self.spark = spark
        self._endpoint = endpoint
        self._connections = connections
        self._patience = patience
        self._collections: dict[str, tuple[DataFrame, bool]] = {}
        self._one_at_a_time = threading.RLock()

    def pages(self, collection: str) -> DataFrame:
        """Return all pages before a collection's first empty page. Unanswered pages have a null body.

        Pages are fetched once and cached so that all steps of a run see the same records. If no empty page is found,
        an outage may be hiding further pages, so `IncompletePaginationError` is raised.
        """
        pages, is_complete = self._paged(collection)
        if not is_complete:
            raise IncompletePaginationError(
                f"{self._patience} pages of {collection} in a row failed or went unanswered"
            )
        non_empty_pages = pages.filter("page_status <> 'empty'")
        return non_empty_pages.selectExpr(
            "request_path", "page_no AS response_id", "response_body", "tries"
        )

    def crawl(self, collections: Sequence[str], first_id: int = 0) -> DataFrame:
        """Return the pages of `collections` with `collection_path`, `page_no`, `page_status` and `record_count`.

        Response ids are unique, greater than `first_id` and increase with the page number. If pagination is
        incomplete, the collection ends with its failed or unanswered pages instead of an empty page.
        """

        def get_pages_with_ids(index: int, collection: str) -> DataFrame:
            response_id = F.col("page_no") * len(collections) + first_id + index
            metadata_cols = {
                "collection_path": F.lit(collection),
                "fetched_at": F.lit(utc_now()),
            }
            pages = self._paged(collection)[0].drop("tries").withColumns(metadata_cols)
            return pages.withColumn(
                "response_id", F.when(F.col("response_id").isNotNull(), response_id)
            )

        return union_by_name(
            get_pages_with_ids(index, collection)
            for index, collection in enumerate(collections)
        )

    def _paged(self, collection: str) -> tuple[DataFrame, bool]:
        with self._one_at_a_time:
            if collection not in self._collections:
                self._collections[collection] = self._ask_for_pages(collection)
            return self._collections[collection]

    def _ask_for_pages(self, collection: str) -> tuple[DataFrame, bool]:
        """Paginate in growing batches. Return pages from 1 through the first empty page, and whether one was found."""
        batches, start_page, last_data_page = [], 1, 0
        while start_page - 1 - last_data_page < self._patience:
            batch_size = (
                max(self._connections, start_page - 1)
                if last_data_page == start_page - 1
                else self._connections
            )
            page_numbers = self.spark.range(start_page, start_page + batch_size).toDF(
                "page_no"
            )
            requests = page_numbers.withColumn(
                "request_path", F.concat(F.lit(collection + PAGE_QUERY), "page_no")
            )
            batches.append(_with_page_status(self.fetch(requests)))
            agg_exprs = (
                "max(IF(page_status = 'records', page_no, NULL))",
                "min(IF(page_status = 'empty', page_no, NULL))",
            )
            max_data_page, first_empty_page = batches[-1].selectExpr(*agg_exprs).first()
            if first_empty_page:
                return (
                    union_by_name(batches).filter(F.col("page_no") <= first_empty_page),
                    True,
                )
            start_page = start_page + batch_size
            last_data_page = max_data_page or last_data_page
        return union_by_name(batches), False

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each distinct request path and join the responses back to the requests."""
        endpoint = self._endpoint
        batch_size = self._ANSWERS_PER_BATCH

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, batch.num_rows, batch_size):
                    paths = batch.column(0).slice(offset, batch_size)
                    attempt_counts, bodies = zip(*map(endpoint.ask, paths.to_pylist()))
                    yield pa.record_batch(
                        {
                            "request_path": paths,
                            "tries": attempt_counts,
                            "response_body": pa.array(bodies, pa.string()),
                        }
                    )

        paths = (
            requests.select("request_path")
            .dropna()
            .distinct()
            .repartition(self._connections, "request_path")
        )
        with self._one_at_a_time:
            responses = materialize(
                paths.mapInArrow(
                    fetch_partition,
                    "request_path string, tries bigint, response_body string",
                )
            )
        response_id = F.expr(
            "IF(response_body IS NULL, NULL, xxhash64(request_path))"
        ).alias("response_id")
        joined_df = requests.join(responses, "request_path", "left").fillna(
            {"tries": 0}
        )
        return joined_df.select(
            *requests.columns, "tries", response_id, "response_body"
        )
