"""Text and path expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def parse_key_value_pairs(pairs: Iterable[str]) -> dict[str, str]:
    """Parse NAME=VALUE options into a dictionary."""
    parts = [pair.partition("=") for pair in pairs]
    if not all(separator for _, separator, _ in parts):
        raise ValueError("every option must be written as NAME=VALUE")
    return {name: value for name, _, value in parts}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def strip_quotes(text: Column) -> Column:
    """Remove every double quote."""
    return F.replace(text, F.lit('"'), F.lit(""))


def last_segment(path: Column) -> Column:
    """Return the last segment of a path or URL, excluding the query string."""
    return F.substring_index(F.substring_index(path, "?", 1), "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the parent directory of a path, without a trailing slash."""
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def rewrite_path(path: Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of `old`, leaving nested directories with the same name unchanged."""
    position = F.instr(path, old)
    return F.when(
        position > 0, F.overlay(path, F.lit(new), position, len(old))
    ).otherwise(path)
