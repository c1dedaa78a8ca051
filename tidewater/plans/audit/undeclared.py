"""Ingestion with schema inference: every incoming field is loaded through CSV and staging into its target.

Uses the same directory layout as `ingest`. Target schemas evolve automatically: each new field adds a column, and a
column's type is widened when a value no longer fits.
"""

from __future__ import annotations

from collections.abc import Mapping
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json_values import json_field, json_integer
from tidewater.operators.cells import WideTableLayout, explode_to_cells
from tidewater.operators.envelopes import parse_envelopes
from tidewater.operators.keyed import latest_per_key
from tidewater.plans.audit.ingest import find_invalid_content
from tidewater.plans.batches.log import RunLog
from tidewater.session import map_concurrently
from tidewater.sinks.files import write_csv
from tidewater.sinks.staging import truncate_and_load
from tidewater.sources.literal import create_dataframe
from tidewater.sources.web_api import ResponseSource
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import KeyedTable, StoredTable

_FIXED_COLUMNS = ["record_id", "last_extract_no"]


class WideTarget:
    """A collection's target table, keyed by `record_id`, with a typed column for every field seen so far."""

    def __init__(self, spark: SparkSession, root: str, path: str, id_field: str):
        self.name = path.rpartition("/")[2]
        self._path = path
        self._id_field = id_field
        self._spark, self._home = spark, f"{root}/{self.name}"
        self._table = KeyedTable(spark, f"{self._home}/target", ["record_id"])

    def read(self) -> DataFrame:
        """Return the wide table, or an empty DataFrame if nothing has been loaded yet."""
        if not self._table.is_new():
            return self._table.read()
        empty_df = create_dataframe(
            self._spark, [], "record_id bigint, last_extract_no int"
        )
        return WideTableLayout(_FIXED_COLUMNS, {self._id_field: "integer"}).typed(
            empty_df
        )

    def cells(self) -> DataFrame:
        """Unpivot the wide table to one row per non-null value."""
        wide_df = self.read()
        cells = WideTableLayout.of(wide_df, _FIXED_COLUMNS).as_cells(wide_df)
        return cells.select(
            F.lit(self.name).alias("target_name"),
            "record_id",
            *cells.columns[2:],
            "last_extract_no",
        )

    def has(self, extract_no: int) -> bool:
        """Return whether the extract has already been merged."""
        return self._table.has(f"extract {extract_no}")

    def load(
        self, source: ResponseSource, extract_no: int, log: RunLog, batch_name: str
    ) -> None:
        """Extract, stage and merge the collection, logging each step as a task."""
        existing_rows = self.read()
        previous_layout = WideTableLayout.of(existing_rows, _FIXED_COLUMNS)
        with log.task(batch_name, f"extract_{self.name}"):
            cells = materialize(
                self._current_cells(source).withColumn(
                    "last_extract_no", F.lit(extract_no)
                )
            )
            layout = previous_layout.widened(cells)
            pivoted = layout.spread(cells)
            write_csv(pivoted, f"{self._home}/csv")
        with log.task(batch_name, f"stage_{self.name}"):
            staged = truncate_and_load(
                StoredTable(self._spark, f"{self._home}/staging"),
                f"{self._home}/csv",
                pivoted.schema,
            )
        with log.task(batch_name, f"merge_{self.name}"):
            if layout.fields == previous_layout.fields:
                self._table.upsert(layout.typed(staged), f"extract {extract_no}")
            else:
                unmatched_rows = previous_layout.as_texts(existing_rows).join(
                    staged, "record_id", "left_anti"
                )
                rows = staged.unionByName(unmatched_rows, allowMissingColumns=True)
                self._table.replace(layout.typed(rows), f"extract {extract_no}")

    def _current_cells(self, source: ResponseSource) -> DataFrame:
        pages = materialize(parse_envelopes(source.pages(self._path)))
        StoredTable(self._spark, f"{self._home}/set_aside").replace(
            find_invalid_content(pages, self._id_field)
        )
        explode_expr = "posexplode(arrays_zip(records, from_json(get(result_lists, 0), 'array<string>'))) AS (place, pair)"
        record_id = json_integer(
            json_field(F.col("pair.records"), self._id_field)
        ).alias("record_id")
        records = pages.selectExpr("response_id", explode_expr)
        records = records.select(
            record_id, "response_id", "place", F.col("pair.1").alias("json")
        )
        latest_records = latest_per_key(
            records.filter("record_id IS NOT NULL"),
            ["record_id"],
            ["response_id", "place"],
        )
        return explode_to_cells(latest_records, "record_id", "json")


def ingest_with_inferred_schema(
    spark: SparkSession,
    extracts: Mapping[int, ResponseSource],
    root: str,
    id_fields: Mapping[str, str],
    batch_name: str = "undeclared_ingest",
) -> list[WideTarget]:
    """Run the batch for each pending extract, oldest first. `id_fields` maps collection paths to their ID fields."""
    targets = [
        WideTarget(spark, root, path, id_field) for path, id_field in id_fields.items()
    ]
    if len({target.name for target in targets}) < len(targets):
        raise ValueError(
            "the collections' paths must differ in their last segment, which names the target"
        )
    log = RunLog(spark, f"{root}/run_log")
    for extract_no, source in sorted(extracts.items()):
        if pending_targets := [
            target for target in targets if not target.has(extract_no)
        ]:
            with log.batch(batch_name):
                map_concurrently(
                    spark,
                    methodcaller("load", source, extract_no, log, batch_name),
                    pending_targets,
                )
    return targets
