"""Versioned Parquet tables with atomic commits that need no transactional catalog.

Each commit is written to a new directory and then published with an empty marker file. A job that fails midway
therefore leaves the previous snapshot readable, and a DataFrame read before a commit stays valid after it.
A commit may carry a tag, such as a delivery date; a write whose tag is already committed is skipped, which makes
reruns idempotent. Each table supports one writer at a time.

A table can optionally delete superseded versions that it wrote itself. Superseded directories from earlier job runs
are left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.text import quoted
from tidewater.operators.keyed import build_key_range_filter, null_safe_join
from tidewater.sinks.files import JSON_WRITE_OPTIONS
from tidewater.sources.literal import as_schema, create_dataframe
from tidewater.storage.files import Folder

# Column names that KeyedTable uses internally; input data must not contain them.
RESERVED_COLUMNS = ("_version", "_cleared", "_newest")

_COMMIT_MARKERS_FOLDER = "_published"
# A commit overwrites the table, appends to it, or compacts all deltas written since the current base commit.
_REPLACE, _ADD, _MERGE = "replace", "add", "merge"


class _Change(NamedTuple):
    version: int
    kind: str
    folder: str
    tag: str


class StoredTable:
    """A versioned table that supports full overwrites and appends."""

    # Internal metadata columns stored alongside the data columns.
    _BOOKKEEPING = StructType()
    _FOLDER_PREFIX = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        expire: bool = False,
    ):
        """`schema` is required only to read the table before its first commit.

        With `expire`, this instance deletes each version it wrote as soon as a newer commit fully supersedes it. This
        invalidates any DataFrame read from the deleted version.
        """
        self._expire = expire
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = as_schema(schema) if schema else None

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._changes()

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists."""
        return tag in self.tags()

    def tags(self) -> list[str]:
        """Return the tags of all tagged commits, oldest first."""
        return [commit.tag for commit in self._changes() if commit.tag]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self._live_changes())

    def replace(self, df: DataFrame, tag: str | None = None) -> StoredTable:
        """Overwrite the table with `df`, creating it if needed."""
        self._publish(df, _REPLACE, tag)
        return self

    def append(self, df: DataFrame, tag: str | None = None) -> StoredTable:
        """Append `df` to the table. Its column names and types must match the table schema."""
        if not self.is_new():
            expected, actual = (
                {field.name: field.dataType.simpleString() for field in schema}
                for schema in (self._stored_schema(), self._own_columns(df))
            )
            if actual != expected:
                raise ValueError(
                    f"{self._folder.path} has the columns {expected}, not {actual}"
                )
        self._publish(df, _ADD, tag)
        return self

    def superseded_folders(self) -> list[str]:
        """Return the directories that the current snapshot no longer references, for a retention job to expire."""
        active_commits = self._live_changes()
        return self._paths(
            commit for commit in self._stored_changes() if commit not in active_commits
        )

    def read_all_versions(self) -> DataFrame:
        """Read the rows of every committed version still in storage, including superseded ones."""
        return self._scan(self._stored_changes())

    def _stored_changes(self) -> list[_Change]:
        existing_folders = set(self._folder.names())
        return [
            commit for commit in self._changes() if commit.folder in existing_folders
        ]

    def _paths(self, commits: Iterable[_Change]) -> list[str]:
        return [f"{self._folder.path}/{commit.folder}" for commit in commits]

    def _changes(self) -> list[_Change]:
        markers = (
            name.split("-", 3)
            for name in self._folder.names(_COMMIT_MARKERS_FOLDER)
            if name[0].isdigit()
        )
        return [
            _Change(
                int(version),
                kind,
                f"{self._FOLDER_PREFIX}{version}-{attempt_id}",
                unquote(tag),
            )
            for version, attempt_id, kind, tag in markers
        ]

    def _live_changes(self) -> list[_Change]:
        active_commits: list[_Change] = []
        for commit in self._changes():
            if commit.kind != _ADD:
                active_commits = active_commits[:1] if commit.kind == _MERGE else []
            active_commits.append(commit)
        return active_commits

    def _own_columns(self, df: DataFrame) -> StructType:
        return StructType(
            [field for field in df.schema if field.name not in self._BOOKKEEPING.names]
        )

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            if self.is_new():
                raise FileNotFoundError(f"no table was stored at {self._folder.path}")
            self._schema = self._own_columns(
                self.spark.read.parquet(*self._paths(self._changes()[-1:]))
            )
        return self._schema

    def _scan(self, commits: Sequence[_Change]) -> DataFrame:
        schema = StructType([*self._stored_schema(), *self._BOOKKEEPING])
        if not commits:
            return create_dataframe(self.spark, [], schema)
        return self._load(self.spark.read.schema(schema), self._paths(commits))

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)

    def _write(self, df: DataFrame, path: str, version: int) -> None:
        df.write.parquet(path, mode="append")

    def _publish(self, df: DataFrame, kind: str, tag: str | None) -> None:
        commits = self._changes()
        if tag and any(commit.tag == tag for commit in commits):
            return
        version = commits[-1].version + 1 if commits else 1
        name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        self._write(
            df,
            f"{self._folder.path}/{self._folder.new_folder(self._FOLDER_PREFIX + name)}",
            version,
        )
        if self._changes() != commits:
            raise RuntimeError(
                f"another writer changed {self._folder.path} meanwhile; this change was not published"
            )
        self._folder.write_text(
            f"{_COMMIT_MARKERS_FOLDER}/{name}-{kind}-{quote(tag or '', safe='')}", ""
        )
        self._schema = self._own_columns(df)
        if self._expire:
            for folder in set(self._folder.names()) - {
                commit.folder for commit in self._live_changes()
            }:
                self._folder.remove_if_own(folder)


class JsonExport(StoredTable):
    """A table stored as JSON Lines, for consumers that need that format. Reading requires an explicit schema."""

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.json(paths, mode="FAILFAST")

    def _write(self, df: DataFrame, path: str, version: int) -> None:
        df.write.options(**JSON_WRITE_OPTIONS).json(path, mode="append")


class PartitionedTable(StoredTable):
    """A table partitioned by the `partition_by` columns, so filters on them benefit from partition pruning."""

    _FOLDER_PREFIX = "change="

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self._partition_by = list(partition_by)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return (
            reader.option("basePath", self._folder.path).parquet(*paths).drop("change")
        )

    def _write(self, df: DataFrame, path: str, version: int) -> None:
        df.write.parquet(path, mode="append", partitionBy=self._partition_by)


class KeyedTable(StoredTable):
    """A merge-on-read table in which newer rows replace older rows with the same key. Key comparison is null-safe.

    An upsert writes only the incoming rows, so its cost scales with the batch rather than the table. Reads drop
    superseded rows with one anti join against the recently changed keys. Once `max_changes` delta commits have
    accumulated they are compacted, and the whole table is rewritten only when they reach half the size of the base.
    Files are sorted by key, so looking up a batch's keys skips most files.
    """

    _BOOKKEEPING = StructType().add("_version", "long").add("_cleared", "boolean")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        max_changes: int = 16,
        expire: bool = False,
    ):
        super().__init__(spark, path, schema, expire)
        self.keys = list(keys)
        self._max_changes = max_changes

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in `matching`.

        Range filters for those keys are pushed down to the scan. If there are few keys, no other rows are shuffled.
        """
        return (
            self._newest(self._live_changes(), matching)
            .filter("_cleared IS NULL")
            .drop("_cleared")
        )

    def upsert(
        self, df: DataFrame, tag: str | None = None, clear: DataFrame | None = None
    ) -> KeyedTable:
        """For each key in `df`, replace all existing rows with the incoming rows.

        Existing rows for the keys in `clear` are deleted even if `df` has no replacement, for example when a
        parent's last child record is removed. All other keys are unchanged.
        """
        if clear is not None:
            tombstones_df = clear.select(
                *map(quoted, self.keys), F.lit(True).alias("_cleared")
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(df, tag)
        base, *deltas = self._live_changes()
        if len(deltas) < self._max_changes:
            return self
        if 2 * sum(
            self._folder.size(delta.folder) for delta in deltas
        ) < self._folder.size(base.folder):
            self._publish(self._newest(deltas), _MERGE, tag=None)
        else:
            self.replace(self.read().repartitionByRange(*map(quoted, self.keys)))
        return self

    def _newest(
        self, commits: Sequence[_Change], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest of `commits` that contains the key."""
        keys = [quoted(key) for key in self.keys]
        range_filter = (
            build_key_range_filter(matching, self.keys[0])
            if commits and matching is not None
            else None
        )

        def scan_commits(selected_commits: Sequence[_Change]) -> DataFrame:
            df = self._scan(selected_commits)
            if range_filter is None:
                return df
            return null_safe_join(
                df.filter(range_filter),
                matching.select(keys).distinct(),
                self.keys,
                "left_semi",
            )

        current_df = scan_commits(commits)
        if len(commits) > 1:
            max_versions_df = (
                scan_commits(commits[1:])
                .groupBy(keys)
                .agg(F.max("_version").alias("_newest"))
            )
            current_df = null_safe_join(
                current_df,
                max_versions_df,
                self.keys,
                "left_anti",
                F.expr("_version < _newest"),
            )
        return current_df.drop("_version")

    def _write(self, df: DataFrame, path: str, version: int) -> None:
        versioned_df = df.withColumn("_version", F.lit(version).cast("bigint"))
        super()._write(
            versioned_df.sortWithinPartitions(*map(quoted, self.keys)), path, version
        )
