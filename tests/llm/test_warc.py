"""Tests for lossless WARC round trips and for reading hand-written archives, some deliberately corrupted."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from tests.llm.support import documents, read_table_rows, with_conflicting_columns
from tests.support import assert_rows, dirtiest_data
from tidewater.llm import jobs
from tidewater.llm.warc import build_payload_index, read_warc, write_warc
from tidewater.llm.warc_format import extract_http_payload

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=1\r\nWiki\r\nA\r\npedia\r\n\xff\x00!\r\n0\r\nTrailer: x\r\n\r\n"
)
PAYLOAD = b"Wikipedia\r\n\xff\x00!"


def record(block, **fields):
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type:\r\n application/http\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(name, total=len(CHUNKED_RESPONSE)):
    continuation = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        record(
            CHUNKED_RESPONSE[:20], Type="response", Record_ID=name, Segment_Number=1
        ),
        record(
            CHUNKED_RESPONSE[20:55],
            Record_ID=f"{name}2",
            Segment_Number=2,
            **continuation,
        ),
        record(
            CHUNKED_RESPONSE[55:],
            Record_ID=f"{name}3",
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation,
        ),
    ]


def expected_index(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    rows = []
    for page_id, payload in payloads:
        canonical_id = max(
            (n for n, other in payloads if other == payload and n is not None),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id not in (None, canonical_id)
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
                None,
            )
        )
    return rows


def test_round_trip_job_indexes_every_page(spark):
    pages = read_table_rows(dirtiest_data(), "pages", "page_id", "url", "html")
    result = jobs.warc_round_trip(spark, dirtiest_data())
    assert_rows(result.drop("segments"), expected_index(pages))
    assert result.filter("segments > 1").count()


def test_edge_case_pages_round_trip_byte_for_byte(spark, root):
    duplicate_html = "é" * 500
    injected_html = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0" * 100
    pages = [(n, "http://example.com/", duplicate_html) for n in (-5, 1, 1, 9, 9, None)]
    pages += [(n, None, "x" * 999) for n in (2, 3)]
    pages += [
        (4, "a b\r\nWARC-Type: revisit", injected_html),
        (5, "", None),
        (6, "é", ""),
        (7, "long", "語" * 300_000),
    ]
    pages += [(1, "same id", "other html")]
    write_warc(
        with_conflicting_columns(documents(spark, pages, PAGES_SCHEMA)),
        root,
        segment_bytes=301,
    )
    records = read_warc(spark, root)
    assert_rows(build_payload_index(records).drop("segments"), expected_index(pages))
    actual = records.filter("page_id IN (4, 5, 7)").select("url", "payload")
    escaped_url = "a%20b%0D%0AWARC-Type:%20revisit"
    assert_rows(
        actual,
        [
            (escaped_url, injected_html.encode()),
            ("", b""),
            ("long", pages[-2][2].encode()),
        ],
    )


def test_writes_each_record_as_separate_gzip_member(spark, root):
    write_warc(
        documents(spark, [(n, "u", "x" * 1500) for n in (1, 2)], PAGES_SCHEMA).coalesce(
            1
        ),
        root,
        segment_bytes=1000,
    )
    remaining = b"".join(path.read_bytes() for path in Path(root).glob("part-*"))
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        content = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert (
            decompressor.eof
            and content.startswith(b"WARC/1.1\r\nWARC-Type: ")
            and content.endswith(b"\r\n\r\n")
        )
        record_types.append(content.split()[2])
    assert sorted(record_types) == [b"continuation", b"response", b"revisit"]


def test_reassembles_and_validates_segments_across_archives(spark, tmp_path):
    valid, gap, no_tail, no_head, conflict = map(
        segments, ["good", "gap", "end", "head", "twice"]
    )
    plain = [
        valid[2],
        gap[0],
        gap[2],
        *no_tail[:2],
        *no_head[1:],
        *segments("length", total=5),
        valid[1],
    ]
    gzipped = [
        valid[1],
        valid[0],
        *conflict,
        conflict[1].replace(b"Chunked", b"chunked"),
    ]
    gzipped += [
        record(CHUNKED_RESPONSE[:70], Type="response", Record_ID="torn"),
        record(b"", Type="revisit", Refers_To="gone"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(b"".join(gzipped)))
    records = read_warc(spark, str(tmp_path))
    incomplete = [(name, 2, None, "missing segment") for name in ("gap", "end", "head")]
    invalid = [
        ("length", 3, None, "wrong total length"),
        ("twice", 4, None, "conflicting segments"),
    ]
    unsegmented = [("torn", 1, None, "broken HTTP framing"), (None, 1, None, None)]
    actual = records.select("record_id", "segments", "payload", "problem")
    assert_rows(
        actual, [("good", 3, PAYLOAD, None), *incomplete, *invalid, *unsegmented]
    )
    assert (
        build_payload_index(records).filter("record_type = 'revisit'").first().problem
        == "response not found"
    )


def test_corrupt_archive_yields_records_before_corruption(spark, tmp_path):
    valid_record = record(CHUNKED_RESPONSE, Type="response", Record_ID="whole")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-20])
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk\r\n")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    actual = read_warc(spark, str(tmp_path)).selectExpr(
        "payload", "problem IS NOT NULL"
    )
    assert_rows(actual, [(PAYLOAD, False), (None, True)] * 3)


@pytest.mark.parametrize(
    "message, payload",
    [
        (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n0\r\n\r\n"),
        (b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\nX: y\n\n3\nabc\n0\n\n", b"abc"),
        (CHUNKED_HEADERS + b"0\r\n\r\n", b""),
        (CHUNKED_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_HEADERS + b"f" * 40 + b"\r\nabc\r\n", None),
        (CHUNKED_HEADERS + b"3\r\nabc\r\n", None),
        (b"HTTP/1.1 200", None),
    ],
)
def test_extract_http_payload_handles_transfer_encoding(message, payload):
    assert extract_http_payload(message) == payload


def test_empty_table_produces_no_records(spark, root):
    write_warc(documents(spark, [], PAGES_SCHEMA), root)
    assert build_payload_index(read_warc(spark, root)).collect() == []
