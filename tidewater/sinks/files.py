"""CSV and JSON exports that round-trip losslessly.

An export replaces any previous export at the same path without deleting it. The previous folder is moved to a
sibling `_superseded` folder, which readers ignore and storage retention policies can expire.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.times import INSTANT_FORMAT, as_instant
from tidewater.storage.files import Folder

# Escape quotes by doubling them (RFC 4180) and preserve whitespace; Spark defaults to backslash escapes and trimming.
CSV_WRITE_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": INSTANT_FORMAT,
    "timeZone": "UTC",
    # Multiline CSV is not splittable (one read task per file), so cap the file size.
    "maxRecordsPerFile": "2000000",
}
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": INSTANT_FORMAT,
    "timeZone": "UTC",
}


def _prepare_export_path(spark: SparkSession, path: str) -> None:
    """Archive any previous export at `path`. Raise `FileExistsError` if the path contains anything else."""
    target = Folder(spark, path)
    if not target.exists():
        return
    if not all(name.startswith(("part-", "_", ".")) for name in target.names()):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    parent, name = posixpath.split(target.path)
    Folder(spark, parent).move(name, f"_superseded/{name}-{uuid.uuid4().hex}")


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a folder of UTF-8 CSV files. Nulls and empty strings are both written as empty fields."""
    _prepare_export_path(df.sparkSession, path)
    df.write.options(**CSV_WRITE_OPTIONS).csv(path, header=header, emptyValue="")


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a folder of JSON Lines files, including null fields.

    Use `single_file` for consumers that cannot read multiple files; it writes all rows in a single task.
    """
    _prepare_export_path(df.sparkSession, path)
    (df.repartition(1) if single_file else df).write.options(**JSON_WRITE_OPTIONS).json(
        path
    )


def get_export_folder(prefix: str, watermark: datetime | str) -> str:
    """The folder for the export of a high-water mark, such as PREFIX/20240601T000000Z. Hadoop forbids colons."""
    return f"{prefix}/{as_instant(watermark):%Y%m%dT%H%M%SZ}"


def unload_json(
    df: DataFrame, prefix: str, watermark: datetime | str, single_file: bool = False
) -> str:
    """Export rows as JSON Lines to a folder named after the watermark and return its path."""
    export_path = get_export_folder(prefix, watermark)
    write_json(df, export_path, single_file)
    return export_path
