"""Tests for materialised lookup tables and scan partition sizing."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import data_dir, physical_plan
from tidewater.llm import tables
from tidewater.session import changed_settings
from tidewater.storage.scratch import get_shared_folder


@pytest.mark.parametrize(
    ("rows", "size", "is_broadcast"),
    [(10, 10**6, True), (9, 10**6, False), (10, 10, False)],
)
def test_lookup_table_is_broadcast_only_within_row_and_byte_limits(
    spark, monkeypatch, rows, size, is_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", rows)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", size)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(100).join(
            tables.materialise_lookup_table(spark.range(10), "numbers"), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
        assert joined.count() == 10


def test_store_writes_to_shared_folder(spark):
    (file,) = tables.store(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_scan_partition_count_scales_with_input_size(spark, root):
    spark.range(100).repartition(8).write.parquet(f"{root}/documents.parquet")
    assert tables.read_corpus(spark, root).rdd.getNumPartitions() == 1
    single_file_df = tables.read_corpus(spark, data_dir("sf0.1"))
    assert single_file_df.rdd.getNumPartitions() >= min(
        8, spark.sparkContext.defaultParallelism
    )


def test_scan_does_not_retain_text_in_off_heap_memory(spark, tmp_path):
    def get_direct_memory_bytes():
        pool = getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$")
        return getattr(pool, "MODULE$").getMetricValue(None)

    rng = random.Random(0)
    # Use synthetic random hex strings so that the text does not compress.
    texts = pa.table({"text": [rng.randbytes(250).hex() for _ in range(120_000)]})
    pq.write_table(texts, tmp_path / "documents.parquet")
    baseline_bytes = get_direct_memory_bytes()
    docs = tables.read_corpus(spark.newSession(), str(tmp_path))
    assert docs.selectExpr("sum(length(text))").first()[0] == 60_000_000
    assert get_direct_memory_bytes() - baseline_bytes < 30_000_000
