"""Landing zone for raw API collection pages, so that downstream jobs can reprocess them as needed."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.columns import union_by_name
from tidewater.sources.tables import SCHEMAS
from tidewater.storage.files import Folder
from tidewater.storage.tables import KeyedTable

_TABLE = "api_responses.parquet"
_PAGE_SCHEMA = "collection_path string, page_no bigint, page_status string"
_COLUMNS = [
    "extract_no",
    "collection_path",
    "page_no",
    "page_status",
    "record_count",
    "response_id",
    "response_body",
]


class PageLandingZone:
    """Manages the `api_responses` table, partitioned by extract, and the `page_problems` table under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)
        self._problems = KeyedTable(
            spark,
            f"{root}/page_problems",
            ["extract_no"],
            f"extract_no int, {_PAGE_SCHEMA}",
        )
        self._root.make_folder(_TABLE)

    def extracts(self) -> list[int]:
        """Return the landed extract numbers in ascending order."""
        return sorted(
            int(name.split("=")[1])
            for name in self._root.names(_TABLE)
            if name.startswith("extract_no=")
        )

    def land(self, extract_no: int, fetch_pages: Callable[[], DataFrame]) -> None:
        """Atomically write the pages returned by `fetch_pages`, unless the extract has already landed."""
        if extract_no in self.extracts():
            return
        pages = fetch_pages()
        temp_dir = f"_drafts/{uuid.uuid4().hex}"
        extract_no_col = F.lit(extract_no).alias("extract_no")
        problems = pages.filter("page_status IN ('failed', 'unanswered')").select(
            extract_no_col, *_COLUMNS[1:4]
        )
        self._problems.upsert(
            problems, clear=self._spark.range(1).select(extract_no_col)
        )
        pages.filter("page_status <> 'unanswered'").write.parquet(
            f"{self._root.path}/{temp_dir}"
        )
        self._root.move(temp_dir, f"{_TABLE}/extract_no={extract_no:d}")

    def problems(self) -> DataFrame:
        """Return the page requests that failed or received no response."""
        return self._problems.read()

    def read(self) -> DataFrame:
        """Return every requested page with its status and response."""
        schema = f"{SCHEMAS['api_responses']}, {_PAGE_SCHEMA}, record_count int"
        responses = self._spark.read.schema(schema).parquet(
            f"{self._root.path}/{_TABLE}"
        )
        return union_by_name(
            [responses, self.problems().filter("page_status = 'unanswered'")]
        ).select(_COLUMNS)
