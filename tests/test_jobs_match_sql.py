"""Check that every job with a reference SQL query returns the same columns, types and rows as DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, dirtiest_data
from tidewater.cli import discover_jobs
from tidewater.session import changed_settings


def get_job_sql(name, job):
    return getattr(
        import_module(job.__module__.replace(".jobs", ".sql")), name.upper(), None
    )


CASES = [
    pytest.param(job, get_job_sql(name, job), id=name)
    for name, job in discover_jobs().items()
    if get_job_sql(name, job)
]


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_job_matches_reference_sql(spark, job, sql):
    # Use a half-hour offset and daylight saving time to expose any dependency on the session time zone.
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(job(spark, dirtiest_data()), sql, dirtiest_data())
