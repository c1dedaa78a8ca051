"""Tests for the command-line interface."""

import pytest

from tests.support import data_dir
from tidewater import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_passes_options_to_job_and_writes_output(spark, root):
    cli.main(
        [
            "refresh_report_export",
            data_dir("sf0.001"),
            "--days",
            "1",
            "--root",
            root,
            "--output",
            f"{root}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{root}/result").select("refresh_date").distinct().count()
        == 1
    )
