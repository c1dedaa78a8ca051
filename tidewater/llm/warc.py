"""Write web pages to WARC archives with revisit and continuation records, and read them back.

All I/O goes through Spark, so it works on any file system Spark supports and tolerates task failures.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewater.llm.tables import materialise_lookup_table, store
from tidewater.llm.texts import BATCH_BYTES, iter_text_batches
from tidewater.llm.warc_format import (
    CorruptArchiveError,
    encode_chunked,
    extract_http_payload,
    read_records,
    serialize_record,
)

MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 16_384
MAX_SEGMENT_BYTES = 8 << 20
CHUNK_BYTES = 8192
ARCHIVE_BYTES = 128 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Maps each column to the WARC header field it is read from. WARC-Page-ID is this library's extension.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_METADATA_COLUMNS = ["archive", *list(_HEADER_FIELDS)[:7]]
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["archive", *_HEADER_FIELDS, "problem"], pa.string()),
        "block": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per `page_id, url, html` row to gzipped archives in the new directory `path`.

    The payload is the UTF-8 encoded HTML (empty if null), wrapped in a chunked HTTP response. Identical payloads of
    at least `min_revisit_bytes` are deduplicated: the page with the highest ID is written as the response and the
    others as revisits of it. Responses longer than `segment_bytes` are split using continuation records. Pages with
    a null ID are always written as responses, duplicate rows each get a record, and other columns are ignored.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"a segment has 1 to {MAX_SEGMENT_BYTES:,} bytes")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8("url").alias("url")
    pages = pages.select(
        F.col("page_id").cast("long"),
        url,
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    revisits = materialise_lookup_table(
        _find_revisits(pages, min_revisit_bytes), "revisits"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    # Spark's text sink appends a line separator to every value. A gzip member under 16 MiB ends in a zero byte (the
    # most significant byte of its size field), so strip that byte and let the sink write it back as the separator.
    def serialize_batches(batches):
        for batch in iter_text_batches(batches, "payload"):
            records = (
                record
                for page in batch.to_pylist()
                for record in _serialize_page(page, warc_date, segment_bytes)
            )
            members = pa.array(
                [record.removesuffix(b"\0") for record in records], pa.binary()
            )
            yield pa.record_batch({"member": members})

    members = pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        serialize_batches, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", ARCHIVE_BYTES // segment_bytes).text(
        path, compression="none", lineSep="\0"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id, digest, response_id` for each revisit. Only digests are shuffled, never payloads."""
    digests = store(
        pages.where(F.length("payload") >= min_bytes).select("page_id", "digest"),
        "payload-digests",
    )
    digest_stats = digests.groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("copies")
    )
    responses = materialise_lookup_table(
        digest_stats.where("copies > 1").drop("copies"), "responses"
    )
    return digests.join(responses, "digest").where("page_id < response_id").distinct()


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, ' '.join(map(str, parts))).urn}>"


def _serialize_page(page: dict, warc_date: str, segment_bytes: int) -> Iterator[bytes]:
    record_id = _make_record_id(page["page_id"], page["digest"])
    url = page["url"] and _UNSAFE_FIELD_CHARS.sub(
        lambda match: quote(match[0]), page["url"]
    )
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["response_id"] is not None:
        response_record_id = _make_record_id(page["response_id"], page["digest"])
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": response_record_id,
        }
        yield serialize_record(fields, _HTTP_HEADER)
        return

    block = _HTTP_HEADER + encode_chunked(page["payload"], CHUNK_BYTES)
    fields["WARC-Segment-Number"] = 1 if len(block) > segment_bytes else None
    yield serialize_record(fields, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of plain or gzipped archives (at most 2 GB each) into one row per logical record.

    The columns are `archive, record_id, record_type, page_id, url, content_type, declared_digest, refers_to_record`,
    `segments` (the segment count), `payload` (without the HTTP header and chunked framing) and `problem`. Segments
    may be out of order or spread across archives, and are deduplicated. Only segmented records are shuffled.

    Records with missing or conflicting segments, a wrong total length or invalid framing have `problem` set and a
    null payload. A truncated or corrupt archive yields the records read so far, plus one row reporting the error.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")

    def load_records(segmented: bool) -> DataFrame:
        parsed = archives.mapInArrow(
            partial(_parse_archives, segmented), from_arrow_schema(_RECORD_SCHEMA)
        )
        numeric_columns = ("page_id", "segment_number", "total_length")
        return parsed.withColumns(
            {name: F.col(name).try_cast("long") for name in numeric_columns}
        )

    unsegmented = load_records(segmented=False).select(
        *_METADATA_COLUMNS, F.lit(1).alias("segments"), "block", "problem"
    )
    return _extract_payloads(
        unsegmented.unionByName(
            _reassemble_segments(store(load_records(segmented=True), "segments"))
        )
    )


def _parse_archives(
    segmented: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield either the segments or the unsegmented records of each archive, in batches of bounded size."""
    rows, buffered_bytes = [], 0
    for archive in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        try:
            for fields, block in read_records(archive["content"]):
                if (_HEADER_FIELDS["segment_number"] in fields) == segmented:
                    rows.append(
                        (
                            archive["path"],
                            *map(fields.get, _HEADER_FIELDS.values()),
                            None,
                            block,
                        )
                    )
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(_RECORD_SCHEMA))
                    )
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            if not segmented:
                rows.append(
                    (archive["path"], *[None] * len(_HEADER_FIELDS), str(error), None)
                )
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order and validate them against the declared total length."""
    segments = segments.withColumn("origin_id", F.coalesce("origin_id", "record_id"))
    unique_segments = segments.select(
        "origin_id", "segment_number", "total_length", "block"
    ).distinct()
    records = unique_segments.groupBy("origin_id").agg(
        F.sort_array(F.collect_list(F.struct("segment_number", "block"))).alias(
            "parts"
        ),
        F.sum(F.length("block")).alias("length"),
        F.max_by("total_length", "segment_number").alias("total_length"),
    )
    segment_numbers = F.col("parts.segment_number")
    is_complete = (segment_numbers == F.sequence(F.lit(1), F.size("parts"))) & F.col(
        "total_length"
    ).isNotNull()
    problem = (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < F.size("parts"),
            "conflicting segments",
        )
        .when(~is_complete, "missing segment")
        .when(F.col("length") != F.col("total_length"), "wrong total length")
    )
    block = F.when(
        problem.isNull(),
        F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary"),
    )
    records = records.withColumns(
        {"segments": F.size("parts"), "block": block, "problem": problem}
    )
    records = records.select("origin_id", "segments", "block", "problem")
    first_segments = (
        segments.where("segment_number = 1")
        .select("origin_id", *_METADATA_COLUMNS)
        .drop("record_id")
    )
    return records.join(first_segments, "origin_id", "left").withColumnRenamed(
        "origin_id", "record_id"
    )


def _extract_payloads(records: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def strip_http_framing(blocks: pa.Array, http_mask: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), http_mask.to_pylist())
        return pa.array(
            [
                extract_http_payload(block) if block and is_http else block
                for block, is_http in pairs
            ],
            pa.binary(),
        )

    block = F.when(~F.col("record_type").eqNullSafe("revisit"), F.col("block"))
    is_http = F.lower("content_type").startswith("application/http")
    records = records.withColumn(
        "payload", strip_http_framing.asNondeterministic()(block, is_http)
    )
    framing_error = F.when(
        block.isNotNull() & F.col("payload").isNull(), "broken HTTP framing"
    )
    return records.select(
        *_METADATA_COLUMNS,
        "segments",
        "payload",
        F.coalesce("problem", framing_error).alias("problem"),
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Index the responses and revisits from `read_warc`, resolving each revisit to the payload it refers to.

    The columns are `page_id, payload_bytes, payload_digest` (hex SHA-1), `record_type`, `refers_to` (for revisits,
    the response's page ID), `segments` and `problem`. Size and digest are null if no payload was read.
    """

    def coalesce_with_response(name: str) -> Column:
        return F.coalesce(name, F.col("response")[name]).alias(name)

    payload_stats = F.length("payload").cast("long").alias("payload_bytes"), F.sha1(
        "payload"
    ).alias("payload_digest")
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    record_columns = [
        "page_id",
        "record_id",
        "record_type",
        "refers_to_record",
        "segments",
        "problem",
    ]
    captures = store(captures.select(*record_columns, *payload_stats), "captures")
    responses = captures.where("payload_digest IS NOT NULL").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(
        F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias("response")
    )
    revisits = captures.where("record_type = 'revisit'")
    responses = responses.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record"
    )
    revisits = revisits.join(
        materialise_lookup_table(responses, "revisited"), "refers_to_record", "left"
    )
    revisits = revisits.withColumn(
        "problem", F.when(F.col("response").isNull(), "response not found")
    )
    resolved = revisits.unionByName(
        captures.where("record_type = 'response'"), allowMissingColumns=True
    )
    index_columns = (
        coalesce_with_response("payload_bytes"),
        coalesce_with_response("payload_digest"),
        "record_type",
    )
    return resolved.select(
        "page_id",
        *index_columns,
        F.col("response.page_id").alias("refers_to"),
        "segments",
        "problem",
    )
