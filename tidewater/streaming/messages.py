"""Read a message broker topic as a stream, either from Kafka or from stored files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import SCHEMAS

# Maps Kafka source columns to their names in the stored message log.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "timestamp": "msg_time",
    "key": "msg_key",
    "value": "msg_value",
}

# Start at the earliest offset, tolerate missing offsets, and split a partition with a large backlog across tasks.
KAFKA_DEFAULTS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxRecordsPerPartition": "2000000",
}


def resolve_source_options(
    source: str, options: Mapping[str, str], intake_limit: int | None = None
) -> dict[str, str]:
    """Return the source's default reader options, overridden by `options`."""
    is_kafka = source == "kafka"
    defaults = dict(KAFKA_DEFAULTS) if is_kafka else {}
    if intake_limit is not None:
        defaults["maxOffsetsPerTrigger" if is_kafka else "maxFilesPerTrigger"] = str(
            intake_limit
        )
    return {**defaults, **options}


def stream_messages(
    spark: SparkSession,
    source: str,
    options: Mapping[str, str],
    intake_limit: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame of raw messages with the `broker_messages` schema.

    `source` is 'kafka', with servers, topic and security settings in `options`, or a file format such as 'parquet',
    with `path` in `options`. `intake_limit` caps the messages or files per trigger; later triggers read the rest.
    """
    reader = spark.readStream.format(source).options(
        **resolve_source_options(source, options, intake_limit)
    )
    if source == "kafka":
        return reader.load().select(*KAFKA_COLUMNS).withColumnsRenamed(KAFKA_COLUMNS)
    return reader.schema(SCHEMAS["broker_messages"]).load()
