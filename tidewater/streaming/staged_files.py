"""Consuming files that another job stages under SUBJECT/in_progress, and archiving them afterwards."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.text import parent_folder, rewrite_path
from tidewater.session import map_concurrently
from tidewater.storage.files import Folder, is_hidden
from tidewater.streaming.sinks import finish, stream_to_parquet

# The archive path is derived by replacing STAGED with ARCHIVED in the staged path.
STAGED = "in_progress/"
ARCHIVED = "completed/processed"
_INTAKE = "intake"


class StagingArea:
    """The `in_progress` and `completed` directories of one dataset under a job's root directory."""

    def __init__(self, spark: SparkSession, root: str, dataset: str):
        self._spark = spark
        self._root = Folder(spark, root)
        self._subject = dataset
        self._staged = f"{dataset}/{STAGED.rstrip('/')}"
        self.path = f"{self._root.path}/{self._staged}"

    def drops(self) -> list[str]:
        """Return the sorted names of staged deliveries, excluding hidden entries such as superseded exports."""
        return [name for name in self._root.names(self._staged) if not is_hidden(name)]

    def archive(self, delivery_name: str) -> None:
        """Move an entire delivery to the archive. If a rerun stages the same name again, both copies are kept."""
        self._move_to_archive(f"{self._staged}/{delivery_name}", delivery_name)

    def drain(self, schema: StructType | str) -> DataFrame:
        """Append the records of all new JSON Lines files to the dataset's table, then archive those files.

        Returns the whole table, with each record's `staged_folder` and `archive_folder` relative to the root.
        Spark tracks processed files by path and exporters reuse file names, so pending files are first moved to a
        uniquely named intake directory and streamed from there. They are archived only after the stream commits, so
        an interruption at any point neither loses nor duplicates records.
        """
        base_path = f"{self._root.path}/{self._subject}"
        intake_root = f"{self._subject}/{_INTAKE}"
        self._root.make_folder(intake_root)
        run_dir = self._root.new_folder(f"{intake_root}/{uuid.uuid4().hex}")
        map_concurrently(self._spark, partial(self._take_in, run_dir), self._waiting())
        # By default Spark silently skips files that are a week older than the newest it has seen.
        options = {
            "recursiveFileLookup": True,
            "mode": "FAILFAST",
            "maxFileAge": "36500d",
        }
        df = self._with_folders(
            self._spark.readStream.options(**options).json(
                f"{base_path}/{_INTAKE}", schema
            )
        )
        finish(stream_to_parquet(df, f"{base_path}/records", f"{base_path}/progress"))
        # Archive intake directories sequentially: files left by an interrupted run may have the same names.
        for name in self._root.names(intake_root):
            intake_dir = f"{intake_root}/{name}"
            map_concurrently(
                self._spark,
                partial(self._merge_into_archive, intake_dir),
                self._root.names(intake_dir),
            )
        self._root.remove_if_own(run_dir)
        return self._spark.read.schema(df.schema).parquet(f"{base_path}/records")

    def _waiting(self) -> Iterator[str]:
        """Yield each delivery's path, or only its finished data files if it is a directory without `_SUCCESS`."""
        for name in self.drops():
            delivery_path = f"{self._staged}/{name}"
            if self._root.is_folder(delivery_path) and not self._root.exists(
                f"{delivery_path}/_SUCCESS"
            ):
                yield from self._root.data_files(delivery_path)
            else:
                yield delivery_path

    def _take_in(self, intake_dir: str, path: str) -> None:
        self._root.move(path, intake_dir + path.removeprefix(self._staged))

    def _merge_into_archive(self, intake_dir: str, relative_path: str) -> None:
        """Recursively merge a path into the archive. A directory not yet in the archive is moved in one operation."""
        source = f"{intake_dir}/{relative_path}"
        if self._root.is_folder(source) and self._root.is_folder(
            self._archived(relative_path)
        ):
            for name in self._root.names(source):
                self._merge_into_archive(intake_dir, f"{relative_path}/{name}")
        else:
            self._move_to_archive(source, relative_path)

    def _archived(self, relative_path: str) -> str:
        return f"{self._staged}/{relative_path}".replace(STAGED, ARCHIVED, 1)

    def _with_folders(self, df: DataFrame) -> DataFrame:
        prefix_depth = self._root.depth + self._subject.count("/") + 3
        relative_path = F.regexp_replace(
            "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{prefix_depth}}}", ""
        )
        relative_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        folder = parent_folder(F.concat(F.lit(self._staged), relative_path))
        return df.withColumns(
            {
                "staged_folder": folder,
                "archive_folder": rewrite_path(folder, STAGED, ARCHIVED),
            }
        )

    def _move_to_archive(self, source: str, relative_path: str) -> None:
        """Move `source` to the archive, adding a numeric suffix before the file extensions on a name collision."""
        target = self._archived(relative_path)
        folder, name = posixpath.split(target)
        stem, dot, extensions = name.partition(".")
        attempt = 1
        while self._root.exists(target):
            attempt += 1
            target = f"{folder}/{stem}-{attempt}{dot}{extensions}"
        self._root.move(source, target)
