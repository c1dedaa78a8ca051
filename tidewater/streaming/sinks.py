"""Streaming sinks for files and stored tables.

Each function that starts a query takes a `checkpoint_dir`, where Spark stores offsets, watermark and state so that a
restart neither loses nor duplicates rows, and a trigger `interval`. Without an interval the query processes all
available data and then stops, which suits scheduled jobs. These functions return the running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.sinks.files import CSV_WRITE_OPTIONS, JSON_WRITE_OPTIONS
from tidewater.storage.tables import KeyedTable


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_dir).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def stream_to_json(
    df: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append to a directory of gzip-compressed JSON Lines files."""
    writer = df.writeStream.format("json").options(
        path=path, compression="gzip", **JSON_WRITE_OPTIONS
    )
    return start(writer, checkpoint_dir, interval)


def stream_to_csv(
    df: DataFrame,
    path: str,
    checkpoint_dir: str,
    interval: str | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append to a directory of headerless CSV files. Empty strings are written as a pair of quotes."""
    writer = df.writeStream.format("csv").options(
        path=path, header=False, **CSV_WRITE_OPTIONS
    )
    return start(
        writer.partitionBy(partition_by) if partition_by else writer,
        checkpoint_dir,
        interval,
    )


def stream_to_parquet(
    df: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append to a Parquet table."""
    return start(
        df.writeStream.format("parquet").option("path", path), checkpoint_dir, interval
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and a tag that is stable across retries.

    The tag includes the query ID, so a query restarted with a new checkpoint directory is not mistaken
    for a retry.
    """

    def process_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}.{batch_id}")

    return start(
        df.writeStream.outputMode("update").foreachBatch(process_tagged_batch),
        checkpoint_dir,
        interval,
    )


def stream_to_keyed_table(
    df: DataFrame, table: KeyedTable, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            # This retried micro-batch is already committed, but Spark must still evaluate it to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, tag)

    return for_each_batch(df, upsert_batch, checkpoint_dir, interval)
