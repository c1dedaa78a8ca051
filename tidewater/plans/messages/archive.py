"""Archive a raw message stream as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import decode_utf8
from tidewater.operators.columns import align_to_schema
from tidewater.sources.files import scan_csv
from tidewater.sources.literal import as_schema
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming.sinks import stream_to_csv, stream_to_parquet

_RECORD_SCHEMA = "msg_offset bigint, timestamp_ms bigint, message_text string"


def start_archive(
    messages: DataFrame, root: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append each message's offset, epoch milliseconds and text to CSV files partitioned by `msg_partition`.

    Messages whose value is null or invalid UTF-8 are quarantined in a separate table with their raw bytes. Both
    sinks resume from their checkpoints and write each message exactly once.
    """
    text = decode_utf8(F.col("msg_value"))
    records = messages.filter(text.isNotNull()).select(
        "msg_partition",
        "msg_offset",
        F.unix_millis("msg_time").alias("timestamp_ms"),
        text.alias("message_text"),
    )
    return [
        stream_to_csv(
            records,
            f"{root}/records",
            f"{root}/progress/records",
            trigger_interval,
            partition_by="msg_partition",
        ),
        stream_to_parquet(
            messages.filter(text.isNull()),
            f"{root}/set_aside",
            f"{root}/progress/set_aside",
            trigger_interval,
        ),
    ]


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archived records. Archived text is never null, so an empty field is read as an empty string."""
    records = scan_csv(spark, f"{root}/records", _RECORD_SCHEMA, header=False).fillna(
        {"message_text": ""}
    )
    # The partition column is inferred from directory names, so it is missing while the archive is empty.
    return align_to_schema(
        records, as_schema(f"msg_partition int, {_RECORD_SCHEMA}"), fill=None
    )


def read_quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Read the messages that could not be archived as text."""
    return spark.read.schema(SCHEMAS["broker_messages"]).parquet(f"{root}/set_aside")
