"""Read corpus tables and materialise intermediate tables to storage that survives executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import BATCH_BYTES
from tidewater.session import changed_settings
from tidewater.sources.tables import read_table_with_file_schema
from tidewater.storage.scratch import new_scratch_path

# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 1 << 20
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
_WHILE_STORING = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the total file size of a table scan, in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a scan's tiny partitions, or repartition a scan of few files across cores. Large scans are unchanged.

    Also changes two settings for the rest of the session. Arrow batches are capped at the size Python workers process
    at once, since any excess would only be buffered in both the JVM and the worker. Parquet vectored I/O is disabled
    so that reads run in the task thread: vectored reads use a thread pool in which each thread retains an off-heap
    buffer as large as the largest column it has read.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES * 9 // 10)
    )
    df.sparkSession.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    max_partitions = max(1, get_table_size_bytes(df) // MIN_TASK_BYTES)
    min_partitions = min(
        max_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions < min_partitions:
        return df.repartition(min_partitions)
    return df.coalesce(max_partitions) if num_partitions > max_partitions else df


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full table, partitioned for expensive per-row processing."""
    return rebalance_partitions(read_table_with_file_schema(spark, data_dir, name))


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared scratch directory and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with changed_settings(spark, _WHILE_STORING):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialise the join side with few rows per key, so hot keys on the other side do not cause task skew.

    The table is broadcast if it is within the row and byte limits. Otherwise the join shuffles and adaptive query
    execution splits the skewed partitions, which it cannot do when the join reads directly from an aggregation.
    """
    return broadcast_if_small(store(df, label))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is within the row and byte limits."""
    can_broadcast = (
        get_table_size_bytes(df) <= MAX_BROADCAST_BYTES
        and df.count() <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(df) if can_broadcast else df
