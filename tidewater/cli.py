"""Command-line interface for listing jobs and running them on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from tidewater import plans
from tidewater.session import get_session

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a `jobs` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all packages under `tidewater.plans`, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{package.name}.jobs")
        for package in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose an optional job parameter as a CLI option with the same name and type."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif parameter.annotation.startswith("Sequence"):
        parser.add_argument(flag, nargs="+", default=default)
    elif parameter.name == "root":
        parser.add_argument(
            flag,
            help="folder for the job's tables and files; default: a new one in the shared folder",
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidewater", description="Run one job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the input tables as NAME.parquet"
        )
        subparser.add_argument(
            "--output",
            help="new folder to write the result to as Parquet; default: show some rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    result_df = job(get_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
