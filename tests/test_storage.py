"""Tests for stored tables, keyed upserts and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows, stopping_at
from tidewater.operators import keyed
from tidewater.sources.literal import collect_at_most, create_dataframe
from tidewater.storage.files import Folder
from tidewater.storage.scratch import get_shared_folder, new_scratch_path
from tidewater.storage.tables import KeyedTable, StoredTable

SCHEMA = "a bigint, b string, value string"
KEY_COLUMNS = ["a", "b"]


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, SCHEMA)


def test_replace_and_append(spark, root, rows):
    table = StoredTable(spark, root, SCHEMA)
    assert table.is_new() and table.read().isEmpty()
    snapshot_df = table.append(rows((1, "x", "old"))).read()
    table.replace(rows((2, "x", "new"))).append(rows((2, "x", "new")))
    assert_rows(StoredTable(spark, root).read(), [(2, "x", "new")] * 2)
    assert_rows(snapshot_df, [(1, "x", "old")])
    assert len(table.superseded_folders()) == 1


def test_schema_change_is_allowed_on_replace_but_rejected_on_append(spark, root, rows):
    StoredTable(spark, root).append(rows((1, "x", "old")))
    new_schema_df = rows((2, "x", "new")).selectExpr("string(a)", "b", "value")
    with pytest.raises(ValueError, match="has the columns"):
        StoredTable(spark, root).append(new_schema_df)
    assert_rows(
        StoredTable(spark, root).replace(new_schema_df).read(), [("2", "x", "new")]
    )


def test_tagged_append_is_idempotent(spark, root, rows):
    for _ in range(2):
        StoredTable(spark, root).append(rows((1, "x", "v")), tag="2024-06-01 10:00/é")
    assert StoredTable(spark, root).read().count() == 1


def test_crash_before_commit_preserves_previous_version(spark, root, rows):
    table = StoredTable(spark, root).replace(rows((1, "x", "old")))
    with stopping_at(Folder, "write_text"):
        table.replace(rows((1, "x", "new")), tag="load")
    assert_rows(table.read(), [(1, "x", "old")])
    assert_rows(
        table.replace(rows((1, "x", "new")), tag="load").read(), [(1, "x", "new")]
    )


def test_reading_unwritten_table_requires_schema(spark, root):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, root).read()


def test_upsert_replaces_whole_rows_and_treats_null_keys_as_equal(spark, root, rows):
    KeyedTable(spark, root, KEY_COLUMNS).upsert(
        rows((1, None, "old"), (None, None, "old"), (0, "", "kept"))
    )
    for _ in range(2):
        KeyedTable(spark, root, KEY_COLUMNS).upsert(
            rows((1, None, None), (None, None, "new"), (1, "X", "added"))
        )
    expected = [
        (1, None, None),
        (None, None, "new"),
        (0, "", "kept"),
        (1, "X", "added"),
    ]
    assert_rows(KeyedTable(spark, root, KEY_COLUMNS).read(), expected)
    assert_rows(
        KeyedTable(spark, root, KEY_COLUMNS).read(
            matching=rows((None, None, "?"), (7, "", "?"))
        ),
        [expected[1]],
    )


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, root, rows):
    table = KeyedTable(spark, root, ["a"]).upsert(
        rows((1, "x", "old"), (1, "y", "old"), (2, "x", "old"), (3, "x", "kept"))
    )
    table.upsert(
        rows((1, "z", "new"), (1, "z", "new")),
        clear=rows((1, None, None), (2, None, None)),
    )
    assert_rows(table.read(), [(1, "z", "new"), (1, "z", "new"), (3, "x", "kept")])


def test_compaction_merges_accumulated_changes_and_preserves_tags(spark, root, rows):
    table = KeyedTable(spark, root, ["a"], max_changes=2)
    for batch_id in (1, 2, 3, 4, 1):
        table.upsert(
            rows((0, "shared", str(batch_id)), (batch_id, "own", "v")),
            tag=f"load {batch_id}",
        )
    assert len(table.superseded_folders()) == 3
    assert_rows(
        table.read(),
        [(0, "shared", "4"), *((batch_id, "own", "v") for batch_id in (1, 2, 3, 4))],
    )


def test_small_changes_are_compacted_without_rewriting_base_files(spark, root, rows):
    table = KeyedTable(spark, root, ["a"], max_changes=2)
    table.upsert(
        spark.range(20_000).selectExpr(
            "id AS a", "md5(string(id)) AS b", "'old' AS value"
        )
    )
    base_files = set(table.read().inputFiles())
    table.upsert(rows((1, "x", "new")), clear=rows((2, None, None), (3, None, None)))
    for value in ("newer", "newest"):
        table.upsert(rows((1, "x", value), (3, "x", value)))
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.superseded_folders()) == 4
    )
    assert_rows(
        table.read().filter("a < 4").select("a", "value"),
        [(0, "old"), (1, "newest"), (3, "newest")],
    )


def test_expiry_deletes_only_versions_written_by_same_instance(spark, root, rows):
    StoredTable(spark, root).replace(rows((0, "x", "earlier run")))
    Path(root, "notes.txt").write_text("kept")
    table = StoredTable(spark, root, expire=True).replace(rows((1, "x", "old")))
    with stopping_at(Folder, "write_text"):
        table.replace(rows((2, "x", "stopped")))
    assert_rows(table.read(), [(1, "x", "old")])
    table.replace(rows((3, "x", "new")))
    assert_rows(
        spark.read.parquet(f"{root}/0*"), [(0, "x", "earlier run"), (3, "x", "new")]
    )
    assert len(table.superseded_folders()) == 1 and Path(root, "notes.txt").exists()


def test_key_range_filter_matches_all_keys_and_skips_large_gaps(spark, rows):
    keys = [-(2**63), *range(0, 40_000, 1_000), 2**63 - 1, None]
    df = rows(*((key, None, None) for key in keys))
    assert df.filter(keyed.build_key_range_filter(df, "a")).count() == len(keys)
    batch_keys = [3, *range(90_000, 91_000)]
    key_filter = keyed.build_key_range_filter(
        rows(*((key, None, None) for key in batch_keys)), "a"
    )
    assert_rows(spark.range(100_000).toDF("a").filter(key_filter), zip(batch_keys))


def test_latest_per_key_treats_null_as_oldest(rows):
    df = rows((1, None, "z"), (1, "a", None), (None, None, "only"))
    assert_rows(
        keyed.latest_per_key(df, ["a"], ["b"], count_as="n"),
        [(1, "a", None, 2), (None, None, "only", 1)],
    )


def test_classify_changes_uses_null_safe_equality(rows):
    target_df = rows((1, None, None), (2, "x", None), (3, "x", "gone"))
    changes_df = keyed.classify_changes(
        target_df, rows((1, None, None), (2, "x", ""), (4, None, None)), ["a"]
    )
    assert_rows(
        changes_df.select("a", "action"),
        [(1, "unchanged"), (2, "updated"), (4, "inserted")],
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs://cluster/shared"
