"""Synthetic corpora and reference implementations for testing the corpus operators."""

import os
import random
import re
import string
import zlib

import duckdb
import pyarrow.parquet as pq

from tidewater.sources.literal import create_dataframe

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names the operators use internally. Tests add them to inputs to check for name collisions.
CONFLICTING_COLUMNS = [
    "node",
    "row",
    "row_key",
    "digest",
    "count",
    "score",
    "lines",
    "removed",
    "other_id",
    "shard",
    "a.b",
]


def documents(spark, rows, schema="doc_id long, text string"):
    return create_dataframe(spark, list(rows), schema)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_words(count, seed):
    """Generate random words, so calls with different seeds are very unlikely to share any."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(count)
    ]


def generate_line(alphabet, length, seed):
    """Generate a line of random characters. Different alphabets simulate different languages."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def tokenize(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(sql, data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in ("documents", "embeddings"):
            connection.register(
                table_name,
                pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")),
            )
        return connection.sql(sql).fetchall()
