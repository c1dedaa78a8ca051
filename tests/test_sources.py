"""Tests for file, archive and SQL sources. The edge-case strings are synthetic."""

import json
import os
import zipfile
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows, read_csv_records, stopping_at, utc
from tidewater.sinks.files import unload_json, write_csv
from tidewater.sinks.staging import truncate_and_load
from tidewater.sources.archives import scan_zip_csv
from tidewater.sources.files import infer_csv, scan_csv, scan_json
from tidewater.sources.literal import create_dataframe
from tidewater.storage.files import Folder
from tidewater.storage.tables import StoredTable
from tidewater.streaming.staged_files import StagingArea

EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    'say "hi"\\',
    "a\nb",
    "a\r\nb",
    "\r",
    " both ",
    "  ",
    "\t",
    "#x",
    "NULL",
    "\\N",
    "é🔑",
    "x" * 99_999,
]
SCHEMA = "text string, id bigint, at timestamp"
ROWS = [
    (text, 2**62 + index, utc("2024-06-01 00:00:00.000001"))
    for index, text in enumerate([*EDGE_CASE_TEXTS, "text", None])
]


def test_csv_load_round_trips_strings_and_replaces_previous_load(spark, root):
    staging_table = StoredTable(spark, f"{root}/staging")
    for rows in (ROWS[:2], [*ROWS, ROWS[0], ("", 0, None), (None, None, None)]):
        write_csv(create_dataframe(spark, rows, SCHEMA), f"{root}/csv")
        truncate_and_load(staging_table, f"{root}/csv", SCHEMA)
    assert_rows(
        staging_table.read(), [*ROWS, ROWS[0], (None, 0, None), (None, None, None)]
    )
    assert set(EDGE_CASE_TEXTS) <= {
        record[0] for record in read_csv_records(f"{root}/csv")
    }


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="other than an earlier export"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scan_csv_fails_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "000").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        scan_csv(spark, str(tmp_path), "a int, b int").collect()


def test_schema_inference_widens_type_for_one_incompatible_value_in_any_file(
    spark, tmp_path
):
    header = "whole,huge,mixed,day,bad day,nothing\n"
    (tmp_path / "000").write_text(header + "1,1,1,2024-02-29,2024-02-29,\n" * 2)
    (tmp_path / "001").write_text(
        header + "-9223372036854775808,9223372036854775808,1e-2,,2023-02-29,\n"
    )
    typed_df, profiles = infer_csv(spark, str(tmp_path))
    assert [profile[2:] for profile in profiles] == [
        ("integer", 3, 0),
        ("number", 3, 0),
        ("number", 3, 0),
        ("date", 2, 1),
        ("text", 3, 0),
        ("text", 0, 3),
    ]
    first_row = (1, 1.0, 1.0, date(2024, 2, 29), "2024-02-29", None)
    assert_rows(
        typed_df,
        [first_row, first_row, (-(2**63), 2.0**63, 0.01, None, "2023-02-29", None)],
    )
    assert scan_csv(spark, str(tmp_path)).schema == typed_df.schema


def test_json_export_round_trips_and_overwrites_export_with_same_watermark(spark, root):
    df = create_dataframe(spark, [*ROWS, ("", 0, None)], SCHEMA)
    unload_json(df.limit(1), root, "2024-06-01 00:00:00.25")
    export_dir = unload_json(df, root, "2024-06-01 00:00:00.25", single_file=True)
    (name,) = [name for name in os.listdir(export_dir) if name.endswith(".json")]
    with open(f"{root}/20240601T000000Z/{name}", encoding="utf-8") as lines:
        assert all(list(json.loads(line)) == ["text", "id", "at"] for line in lines)
    assert_rows(scan_json(spark, root, SCHEMA), [*ROWS, ("", 0, None)])


def test_scan_zip_csv_reads_only_first_member_of_each_archive(spark, tmp_path):
    csv_by_archive = {
        "one.zip": 'note,id,size\r\n"a ""b""\nc",1,NaN\r\n" ",2,2.5\r\n',
        "two.ZIP": "\ufeffid,size,note\n3,,\n4,1,NA\n",
    }
    for name, text in csv_by_archive.items():
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr("z.dat", text)
            archive.writestr("a.csv", text)
    zipfile.ZipFile(tmp_path / "empty.zip", "w").close()
    df = scan_zip_csv(spark, str(tmp_path), "id bigint, size double, note string")
    assert_rows(
        df, [(1, None, 'a "b"\nc'), (2, 2.5, " "), (3, None, None), (4, 1.0, "NA")]
    )


def test_staging_area_ignores_superseded_exports(spark, root):
    staging_area = StagingArea(spark, root, "notes")
    for _ in range(2):
        unload_json(spark.range(1), staging_area.path, "2024-06-01 00:00:00")
    assert staging_area.drops() == ["20240601T000000Z"]


def stage_file(root, path, *ids):
    file = root / "notes" / "in_progress" / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f'{{"id": {record_id}}}\n' for record_id in ids))
    return file


def test_staged_files_are_consumed_once_and_then_archived(spark, tmp_path):
    root = tmp_path / "in_progress" / "a root"
    staging_area = StagingArea(spark, str(root), "notes")
    assert staging_area.drain("id bigint").isEmpty()
    stage_file(root, "a+b c/in_progress/1.json", 1, 1)
    stage_file(root, "may/empty.json")
    with stopping_at(Folder, "move"):
        staging_area.drain("id bigint")
    os.utime(stage_file(root, "may/very old.json", 2), (1e9, 1e9))

    nested_path_row = (
        1,
        "notes/in_progress/a+b c/in_progress",
        "notes/completed/processeda+b c/in_progress",
    )
    assert_rows(
        staging_area.drain("id bigint"),
        [
            nested_path_row,
            nested_path_row,
            (2, "notes/in_progress/may", "notes/completed/processedmay"),
        ],
    )
    assert not list((root / "notes" / "in_progress").rglob("*.json"))
    assert len(list((root / "notes" / "completed").rglob("*.json"))) == 3


@pytest.mark.parametrize("stop_before", ["intake", "completed"])
def test_reused_file_name_is_consumed_exactly_once_after_crash(
    spark, tmp_path, stop_before
):
    stage_file(tmp_path, "may/000.json", 1)
    StagingArea(spark, str(tmp_path), "notes").drain("id bigint")
    stage_file(tmp_path, "may/000.json", 2)
    with stopping_at(
        Folder, "move", lambda folder, source, target: stop_before in target
    ):
        StagingArea(spark, str(tmp_path), "notes").drain("id bigint")
    stage_file(
        tmp_path, "may/001.json" if stop_before == "intake" else "may/000.json", 3
    )

    result_df = StagingArea(spark, str(tmp_path), "notes").drain("id bigint")
    assert_rows(
        result_df,
        [
            (record_id, "notes/in_progress/may", "notes/completed/processedmay")
            for record_id in (1, 2, 3)
        ],
    )
    assert [file.parent.name for file in (tmp_path / "notes").rglob("*.json")] == [
        "processedmay"
    ] * 3


def test_drain_moves_completed_directory_as_a_unit_and_skips_temporary_files(
    spark, tmp_path
):
    staging_area = StagingArea(spark, str(tmp_path), "notes")
    spark.range(20).repartition(5).write.json(f"{staging_area.path}/export")
    temp_file = stage_file(tmp_path, "may/_temporary/0.json", 99)
    with mock.patch.object(
        Folder, "move", autospec=True, side_effect=Folder.move
    ) as mock_move:
        assert_rows(staging_area.drain("id bigint").select("id"), zip(range(20)))
    assert mock_move.call_count == 2 and temp_file.exists()
